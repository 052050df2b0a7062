-- uses: prices
SELECT p.symbol, p.file_date, p.open_time, h::INTEGER AS horizon, (f.close - p.close) / p.close AS forward_return
FROM (SELECT *, unnest(range(1, 121)) AS h FROM prices) p
JOIN prices f ON f.symbol = p.symbol AND f.open_time = p.open_time + h * 60000
