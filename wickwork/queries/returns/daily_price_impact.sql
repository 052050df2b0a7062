-- uses: price_returns, trades
WITH flows AS (
    SELECT symbol, file_date, open_time, sum(CASE WHEN is_buyer_maker THEN -notional ELSE notional END) / 1e6 AS x
    FROM trades
    GROUP BY ALL
), moves AS (
    SELECT symbol, open_time + 60000 AS open_time, forward_return AS y FROM price_returns WHERE horizon = 1
)
SELECT symbol, file_date, count(*) AS minutes,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS impact_per_million,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM flows JOIN moves USING (symbol, open_time)
GROUP BY symbol, file_date
HAVING count(*) >= 30
