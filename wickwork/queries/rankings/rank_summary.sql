-- uses: rankings_job
SELECT symbol, count(*) AS observations, min(rank) AS best_rank, max(rank) AS worst_rank,
       median(rank)::DOUBLE AS median_rank,
       100 * count(*) FILTER (rank <= 10) / count(*) AS top10_share,
       100 * count(*) FILTER (rank <= 20) / count(*) AS top20_share
FROM rankings_job
WHERE symbol IS NOT NULL
GROUP BY symbol
