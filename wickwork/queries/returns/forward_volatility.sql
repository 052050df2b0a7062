-- uses: prices, price_returns
SELECT p.symbol, p.open_time,
       CASE WHEN count(r) FILTER (n < 15) = 15 THEN sqrt(sum(r * r) FILTER (n < 15)) END AS volatility_15m,
       CASE WHEN count(r) FILTER (n < 60) = 60 THEN sqrt(sum(r * r) FILTER (n < 60)) END AS volatility_60m,
       CASE WHEN count(r) = 120 THEN sqrt(sum(r * r)) END AS volatility_120m
FROM (SELECT symbol, open_time, unnest(range(120)) AS n FROM prices) p
LEFT JOIN (SELECT symbol, open_time, forward_return AS r FROM price_returns WHERE horizon = 1) steps
  ON steps.symbol = p.symbol AND steps.open_time = p.open_time + n * 60000
GROUP BY p.symbol, p.open_time
