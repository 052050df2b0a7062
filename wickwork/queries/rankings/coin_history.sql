-- uses: rankings_job
SELECT * FROM rankings_job WHERE symbol = 'ADA'
