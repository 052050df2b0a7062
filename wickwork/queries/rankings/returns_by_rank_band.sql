-- uses: price_returns, standings
SELECT r.file_date, CASE WHEN r.file_date - s.day <= 14 THEN s.band ELSE 'unranked' END AS band,
       count(DISTINCT r.symbol) AS symbols, count(*) AS observations, avg(forward_return) AS mean_return,
       avg(abs(forward_return)) AS mean_abs_return
FROM (SELECT * FROM price_returns WHERE horizon = 60) r
ASOF LEFT JOIN standings s ON r.symbol = s.symbol || 'USDT' AND r.file_date > s.day
GROUP BY 1, 2
