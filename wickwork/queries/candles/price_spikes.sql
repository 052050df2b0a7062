-- uses: prices
SELECT *, (close - local_median) / local_median AS deviation
FROM (
    SELECT p.symbol, p.open_time, p.close, count(*)::INTEGER AS neighbours, median(n.close) AS local_median
    FROM (SELECT *, unnest(range(-5, 6)) AS step FROM prices) p
    JOIN prices n ON n.symbol = p.symbol AND n.open_time = p.open_time + step * 60000
    WHERE step <> 0
    GROUP BY ALL
)
WHERE neighbours >= 4 AND abs(deviation) > 0.03
