-- uses: rankings_job
SELECT snapshot_date, count(*) AS coins, sum(market_cap) AS total_market_cap, max(weight) AS largest_weight,
       coalesce(sum(weight) FILTER (rank <= 10), 0) AS top10_weight,
       coalesce(sum(weight) FILTER (rank <= 20), 0) AS top20_weight, sum(weight * weight) AS herfindahl
FROM (SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY snapshot_date) AS weight
      FROM rankings_job WHERE isfinite(market_cap) AND market_cap > 0)
GROUP BY snapshot_date
