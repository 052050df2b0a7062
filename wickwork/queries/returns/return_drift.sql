-- uses: price_returns
WITH sides AS (
    SELECT symbol, file_date, horizon, forward_return, 1 AS own FROM price_returns
    UNION ALL
    SELECT symbol, file_date + 1, horizon, forward_return, 0 FROM price_returns
),
shares AS (
    SELECT *, sum(own) OVER so_far / sum(own) OVER whole - sum(1 - own) OVER so_far / sum(1 - own) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY symbol, file_date, horizon), so_far AS (whole ORDER BY forward_return)
)
SELECT symbol, file_date, horizon, sum(own)::BIGINT AS observations, sum(1 - own)::BIGINT AS previous_observations,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY symbol, file_date, horizon
HAVING observations > 0 AND previous_observations > 0
