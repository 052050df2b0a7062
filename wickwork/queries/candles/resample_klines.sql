-- uses: prices
SELECT symbol, label AS bar_interval, bucket AS open_time,
       first(CASE WHEN isfinite(open) THEN open END ORDER BY minute_time) AS open,
       max(high) FILTER (isfinite(high)) AS high,
       min(low) FILTER (isfinite(low)) AS low,
       last(close ORDER BY minute_time) AS close,
       sum(volume) FILTER (isfinite(volume)) AS volume,
       count(*) AS minutes
FROM (SELECT *, open_time AS minute_time, open_time - ((open_time % width) + width) % width AS bucket
      FROM (SELECT *, unnest(['15m', '4h']) AS label, unnest([900000, 14400000]) AS width FROM prices))
GROUP BY symbol, label, bucket
