-- uses: prices, price_returns
WITH past AS (
    SELECT symbol, open_time + horizon * 60000 AS open_time,
           max(forward_return) FILTER (horizon = 1) AS step,
           max(forward_return) FILTER (horizon = 5) AS past_return_5m,
           max(forward_return) FILTER (horizon = 60) AS past_return_60m
    FROM price_returns
    GROUP BY 1, 2
)
SELECT symbol, open_time, past_return_5m, past_return_60m,
       (count(*) OVER last_hour)::INTEGER AS window_minutes,
       avg(close) OVER last_hour AS mean_close,
       sqrt(sum(step * step) OVER last_hour) AS volatility
FROM prices LEFT JOIN past USING (symbol, open_time)
WINDOW last_hour AS (PARTITION BY symbol ORDER BY open_time RANGE 59 * 60000 PRECEDING)
