-- uses: standings
SELECT symbol, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot, band, count(*) AS weeks,
       min(rank) AS best_rank, max(snapshot_date) = (SELECT max(snapshot_date) FROM standings) AS is_current
FROM (SELECT *, day - 7 * (row_number() OVER (PARTITION BY symbol, band ORDER BY day))::INTEGER AS spell
      FROM standings)
GROUP BY symbol, band, spell
