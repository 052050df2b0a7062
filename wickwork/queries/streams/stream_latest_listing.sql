-- uses: fetched_listings
SELECT symbol, snapshot_date, rank, name, price, market_cap
FROM fetched_listings
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date DESC, rank NULLS LAST, fetch_id DESC, pos) = 1
