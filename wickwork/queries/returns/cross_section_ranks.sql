-- uses: price_returns
SELECT symbol, open_time, forward_return, count(*) OVER (PARTITION BY open_time) AS peers,
       rank() OVER (PARTITION BY open_time ORDER BY forward_return DESC) AS return_rank,
       median(forward_return) OVER (PARTITION BY open_time) AS median_return
FROM price_returns
WHERE horizon = 60
