SELECT * REPLACE (CASE WHEN NOT isnan(close) THEN close END AS close)
FROM klines
WHERE open_time % 60000 = 0
  AND open_time >= epoch_ms(file_date) AND open_time < epoch_ms(file_date) + 86400000
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, open_time ORDER BY row_id) = 1
