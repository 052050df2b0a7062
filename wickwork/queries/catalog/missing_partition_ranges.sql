-- uses: stored_days
SELECT dataset, symbol, bar_interval, file_date + 1 AS first_missing,
       lead(file_date) OVER (PARTITION BY dataset, symbol, bar_interval ORDER BY file_date) - 1 AS last_missing,
       (last_missing - file_date)::INTEGER AS missing_days
FROM stored_days
QUALIFY missing_days > 0
