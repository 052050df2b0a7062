-- uses: rankings_job
SELECT *, strptime(snapshot_date, '%Y%m%d')::DATE AS day,
       CASE WHEN rank <= 10 THEN 'top10' WHEN rank <= 20 THEN 'top20' ELSE 'rest' END AS band
FROM rankings_job
WHERE symbol IS NOT NULL AND rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY rank, page_no, pos) = 1
