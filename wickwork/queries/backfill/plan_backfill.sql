WITH requested AS (
    SELECT symbol, file_date, count(*) AS requests, coalesce(bool_or(force_overwrite), false) AS forced,
           'raw/aggTrades/symbol=' || symbol || '/date=' || file_date || '/data.parquet' AS object_key,
           'https://archive.example/aggTrades/' || symbol || '/' || symbol || '-aggTrades-' || file_date || '.zip'
               AS source_url
    FROM backfill_requests
    WHERE symbol IS NOT NULL AND file_date IS NOT NULL
    GROUP BY symbol, file_date
)
SELECT r.*, o.object_key IS NOT NULL AS already_exists,
       CASE WHEN o.object_key IS NOT NULL AND NOT forced THEN 'skip'
            WHEN EXISTS (FROM trade_archives a WHERE a.symbol = r.symbol AND a.file_date = r.file_date) THEN 'load'
            ELSE 'download' END AS action
FROM requested r LEFT JOIN lake_objects o ON o.object_key = r.object_key
