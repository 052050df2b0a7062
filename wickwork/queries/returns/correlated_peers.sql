-- uses: symbol_correlations
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER AS place,
       peer, observations, correlation
FROM symbol_correlations
QUALIFY place <= 3
