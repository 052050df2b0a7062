-- uses: source_days
SELECT symbol, bar_interval, file_date, target_key,
       CASE WHEN object_key IS NOT NULL THEN 'skipped' WHEN failed THEN 'failed' ELSE 'uploaded' END AS status,
       CASE WHEN object_key IS NULL AND NOT failed THEN row_count END AS row_count
FROM (SELECT *, 'targets/forward_returns/symbol=' || symbol || '/interval=' || bar_interval
                || '/date=' || file_date || '/data.parquet' AS target_key
      FROM source_days)
LEFT JOIN lake_objects ON object_key = target_key
