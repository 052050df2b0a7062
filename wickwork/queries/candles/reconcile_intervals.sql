-- uses: candles
WITH finite AS (SELECT * REPLACE (CASE WHEN isfinite(close) THEN close END AS close) FROM candles)
SELECT c.symbol, c.bar_interval, c.open_time, c.close, m.close AS minute_close,
       CASE WHEN c.close IS NULL OR m.close IS NULL THEN 'unknown'
            WHEN c.close = m.close THEN 'match' ELSE 'mismatch' END AS status
FROM finite c
JOIN (VALUES ('5m', 5), ('15m', 15), ('1h', 60), ('1d', 1440)) lengths(bar_interval, minutes) USING (bar_interval)
LEFT JOIN finite m
  ON m.symbol = c.symbol AND m.bar_interval = '1m' AND m.open_time = c.open_time + (minutes - 1) * 60000
