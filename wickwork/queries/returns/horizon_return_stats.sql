-- uses: price_returns
SELECT symbol, horizon, count(*) AS observations, avg(forward_return) AS mean_return,
       stddev_samp(forward_return) AS stddev_return, min(forward_return) AS min_return,
       max(forward_return) AS max_return, avg((forward_return > 0)::INTEGER) AS up_share
FROM price_returns
GROUP BY ALL
