-- uses: candles
SELECT symbol, bar_interval, file_date, failed, coalesce(row_count, 0) AS row_count
FROM (SELECT symbol, bar_interval, file_date, coalesce(bool_or(open_time % 60000 <> 0), false) AS failed
      FROM klines GROUP BY ALL)
LEFT JOIN (SELECT symbol, bar_interval, file_date, count(*) AS row_count FROM candles GROUP BY ALL)
USING (symbol, bar_interval, file_date)
