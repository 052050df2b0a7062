-- uses: fetched_listings
SELECT * EXCLUDE (fetch_id, is_latest) FROM fetched_listings WHERE is_latest
