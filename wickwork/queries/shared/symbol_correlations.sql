-- uses: price_returns
WITH quarters AS (SELECT * FROM price_returns WHERE horizon = 15 AND open_time % 900000 = 0)
SELECT a.symbol, b.symbol AS peer, count(*) AS observations, corr(a.forward_return, b.forward_return) AS correlation
FROM quarters a JOIN quarters b ON a.open_time = b.open_time AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 12
   AND min(a.forward_return) < max(a.forward_return) AND min(b.forward_return) < max(b.forward_return)
