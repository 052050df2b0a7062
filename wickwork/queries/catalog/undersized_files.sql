-- uses: mirror_listing AS lake_objects, stored_days
SELECT a.object_key, dataset, symbol, bar_interval, a.file_date, a.size_bytes,
       count(*) FILTER (is_near)::INTEGER AS neighbours, median(b.size_bytes) FILTER (is_near) AS median_bytes,
       CASE WHEN a.size_bytes <= 0 THEN 'empty' WHEN a.size_bytes < median_bytes / 4 THEN 'small' END AS reason
FROM stored_days a JOIN stored_days b USING (dataset, symbol, bar_interval),
     LATERAL (SELECT abs(a.file_date - b.file_date) BETWEEN 1 AND 7 AS is_near)
GROUP BY a.object_key, dataset, symbol, bar_interval, a.file_date, a.size_bytes
HAVING reason IS NOT NULL
