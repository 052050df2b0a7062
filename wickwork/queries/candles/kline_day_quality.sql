WITH classed AS (
    SELECT *,
           CASE WHEN open_time IS NULL THEN 'null_time'
                WHEN open_time % 60000 <> 0 THEN 'off_minute'
                WHEN open_time < epoch_ms(file_date) OR open_time >= epoch_ms(file_date) + 86400000 THEN 'wrong_date'
                WHEN row_number() OVER same_minute > 1 THEN 'duplicate'
                ELSE 'clean' END AS class,
           coalesce(close, 'nan') <> first_value(coalesce(close, 'nan')) OVER same_minute AS differs
    FROM klines
    WINDOW same_minute AS (PARTITION BY symbol, bar_interval, file_date, open_time ORDER BY row_id)
)
SELECT symbol, bar_interval, file_date, count(*) AS raw_rows,
       count(*) FILTER (class = 'null_time') AS null_times,
       count(*) FILTER (class = 'off_minute') AS off_minute,
       count(*) FILTER (class = 'wrong_date') AS wrong_date,
       count(*) FILTER (class = 'duplicate') AS duplicates,
       count(*) FILTER (class = 'clean') AS clean_rows,
       count(*) FILTER (class = 'duplicate' AND differs) AS conflicts,
       count(*) FILTER (class = 'clean' AND (isfinite(close) AND close > 0) IS NOT TRUE) AS bad_closes
FROM classed
GROUP BY ALL
