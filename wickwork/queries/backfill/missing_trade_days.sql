-- uses: stored_days
SELECT symbol, file_date,
       EXISTS (FROM backfill_requests r WHERE r.symbol = m.symbol AND r.file_date = m.file_date) AS is_requested,
       EXISTS (FROM trade_archives a WHERE a.symbol = m.symbol AND a.file_date = m.file_date) AS has_archive
FROM (
    SELECT symbol, file_date FROM stored_days WHERE dataset = 'klines'
    EXCEPT
    SELECT symbol, file_date FROM stored_days WHERE dataset = 'trades'
) m
