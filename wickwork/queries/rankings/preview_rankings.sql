-- uses: rankings_job
SELECT * EXCLUDE (page_no, pos) FROM rankings_job ORDER BY snapshot_date, page_no, pos LIMIT 5
