-- uses: price_returns
WITH steps AS (SELECT * FROM price_returns WHERE horizon = 1), pairs AS (
    SELECT other.symbol, step::INTEGER AS lag_minutes, leader.forward_return AS x, other.forward_return AS y
    FROM (SELECT *, unnest(range(-5, 6)) AS step FROM steps WHERE symbol = 'ADAUSDT') leader
    JOIN steps other ON other.open_time = leader.open_time + step * 60000 AND other.symbol <> 'ADAUSDT'
)
SELECT symbol, lag_minutes, count(*) AS observations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS beta
FROM pairs
GROUP BY symbol, lag_minutes
HAVING count(*) >= 30
