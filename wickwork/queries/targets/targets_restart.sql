-- uses: source_days
SELECT run_no, count(*) AS processed_days,
       count(*) FILTER (NOT failed AND first_run = run_no) AS uploaded_days,
       count(*) FILTER (NOT failed AND first_run < run_no) AS skipped_days,
       count(*) FILTER (failed) AS failed_days,
       coalesce(sum(row_count) FILTER (NOT failed AND first_run = run_no), 0)::BIGINT AS uploaded_rows,
       coalesce(sum(row_count) FILTER (NOT failed), 0)::BIGINT AS stored_rows
FROM (SELECT *, CASE WHEN file_date <= DATE '2022-04-30' THEN 1 ELSE 2 END AS first_run, unnest([1, 2, 3]) AS run_no
      FROM source_days)
WHERE first_run <= run_no
GROUP BY run_no
