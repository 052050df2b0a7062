-- uses: prices
WITH troughs AS (
    SELECT symbol, open_time AS trough_time, peak, (peak - close) / peak AS max_drawdown
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY open_time) AS peak FROM prices)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (peak - close) / peak DESC, open_time) = 1
)
SELECT symbol, max_drawdown, min(open_time) FILTER (close = peak) AS peak_time, trough_time,
       min(open_time) FILTER (open_time > trough_time AND close >= peak) AS recovery_time
FROM troughs JOIN prices USING (symbol)
GROUP BY ALL
