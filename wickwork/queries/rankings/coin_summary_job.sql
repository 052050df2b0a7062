-- uses: rank_summary
SELECT * FROM rank_summary WHERE symbol = 'ADA'
