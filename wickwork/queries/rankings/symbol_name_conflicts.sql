-- uses: rankings_job
SELECT symbol, name, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot, count(*) AS weeks,
       count(*) FILTER (names_that_week > 1) AS shared_weeks
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, snapshot_date) AS names_that_week
      FROM (SELECT DISTINCT symbol, name, snapshot_date FROM rankings_job
            WHERE symbol IS NOT NULL AND name IS NOT NULL))
GROUP BY symbol, name
QUALIFY count(*) OVER (PARTITION BY symbol) > 1
