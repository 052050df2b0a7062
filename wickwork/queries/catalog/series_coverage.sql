-- uses: stored_days
SELECT dataset, symbol, bar_interval, min(file_date) AS first_day, max(file_date) AS last_day,
       count(*) AS stored_days, count(*) / (max(file_date) - min(file_date) + 1) AS coverage,
       sum(size_bytes)::BIGINT AS size_bytes
FROM stored_days
GROUP BY dataset, symbol, bar_interval
