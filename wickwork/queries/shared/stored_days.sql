SELECT object_key, dataset, part.symbol AS symbol, part.bar_interval AS bar_interval,
       try_cast(part.day AS DATE) AS file_date, size_bytes, modified_at
FROM (
    SELECT *, 'klines' AS dataset, regexp_extract(object_key,
        '^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=(\d{4}-\d{2}-\d{2})/data\.parquet$',
        ['symbol', 'bar_interval', 'day']) AS part
    FROM lake_objects
    UNION ALL
    SELECT *, 'trades' AS dataset, regexp_extract(object_key,
        '^raw/aggTrades/symbol=([^/]+)()/date=(\d{4}-\d{2}-\d{2})/data\.parquet$',
        ['symbol', 'bar_interval', 'day']) AS part
    FROM lake_objects
    UNION ALL
    SELECT *, 'targets' AS dataset, regexp_extract(object_key,
        '^targets/forward_returns/symbol=([^/]+)/interval=([^/]+)/date=(\d{4}-\d{2}-\d{2})/data\.parquet$',
        ['symbol', 'bar_interval', 'day']) AS part
    FROM lake_objects
)
WHERE try_cast(part.day AS DATE) >= DATE '0001-01-01'
