-- The stored returns of whichever table the including statement calls "source".
SELECT symbol, bar_interval, file_date, open_time,
       list(CASE WHEN isfinite(r) THEN coalesce(try_cast(r AS FLOAT), sign(r) * 'inf'::FLOAT) ELSE 0 END::FLOAT
            ORDER BY h) AS horizon_returns
FROM (
    SELECT c.symbol, c.bar_interval, c.file_date, c.open_time, h, (f.close - c.close) / nullif(c.close, 0) AS r
    FROM (SELECT *, unnest(range(1, 121)) AS h FROM source) c
    LEFT JOIN source f
      ON f.symbol = c.symbol AND f.bar_interval = c.bar_interval AND f.open_time = c.open_time + h * 60000
)
GROUP BY ALL
