-- uses: stored_days
SELECT * EXCLUDE (modified_at) FROM stored_days
