-- uses: prices, symbol_correlations
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT symbol, peer FROM symbol_correlations WHERE round(correlation, 9) >= 0.6
), reachable(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM prices
    UNION
    SELECT r.symbol, e.peer FROM reachable r JOIN edges e ON e.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges e WHERE e.symbol = r.symbol) AS links
FROM reachable r
GROUP BY symbol
