SELECT row_id, symbol, bar_interval, file_date, open_time,
       open_time % 60000 <> 0 AS off_minute,
       open_time < epoch_ms(file_date) OR open_time >= epoch_ms(file_date) + 86400000 AS wrong_date,
       ((open_time % 60000) + 60000) % 60000 AS past_minute_ms
FROM klines
WHERE off_minute OR wrong_date
