-- uses: prices, standings
SELECT p.symbol, p.file_date, rank, price, min(close) AS lowest_close, max(close) AS highest_close,
       CASE WHEN price < min(close) THEN (price - min(close)) / min(close)
            WHEN price > max(close) THEN (price - max(close)) / max(close)
            ELSE 0 END AS deviation
FROM standings s JOIN prices p ON p.symbol = s.symbol || 'USDT' AND p.file_date = s.day
WHERE isfinite(price) AND price > 0
GROUP BY p.symbol, p.file_date, rank, price
