-- uses: stored_days
WITH sources AS (FROM stored_days WHERE dataset = 'klines')
SELECT t.symbol, t.bar_interval, t.file_date, t.object_key AS target_key,
       CASE WHEN s.object_key IS NULL THEN 'orphan'
            WHEN s.modified_at > t.modified_at THEN 'source_newer'
            WHEN n.modified_at > t.modified_at THEN 'next_day_newer' END AS reason
FROM stored_days t
LEFT JOIN sources s ON s.symbol = t.symbol AND s.bar_interval = t.bar_interval AND s.file_date = t.file_date
LEFT JOIN sources n ON n.symbol = t.symbol AND n.bar_interval = t.bar_interval AND n.file_date = t.file_date + 1
WHERE t.dataset = 'targets' AND reason IS NOT NULL
