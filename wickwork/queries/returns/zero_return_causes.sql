-- uses: candles
WITH minute_candles AS (SELECT * FROM candles WHERE bar_interval = '1m'), causes AS (
    SELECT c.symbol, h::INTEGER AS horizon,
           CASE WHEN (isfinite(c.close) AND c.close <> 0) IS NOT TRUE THEN 'bad_current'
                WHEN f.row_id IS NULL THEN 'no_future'
                WHEN isfinite(f.close) IS NOT TRUE THEN 'bad_future'
                WHEN f.close = c.close THEN 'flat'
                ELSE 'moved' END AS cause
    FROM (SELECT *, unnest(range(1, 121)) AS h FROM minute_candles) c
    LEFT JOIN minute_candles f ON f.symbol = c.symbol AND f.open_time = c.open_time + h * 60000
)
SELECT symbol, horizon,
       count(*) FILTER (cause = 'bad_current') AS bad_current, count(*) FILTER (cause = 'no_future') AS no_future,
       count(*) FILTER (cause = 'bad_future') AS bad_future, count(*) FILTER (cause = 'flat') AS flat,
       count(*) FILTER (cause = 'moved') AS moved
FROM causes
GROUP BY ALL
