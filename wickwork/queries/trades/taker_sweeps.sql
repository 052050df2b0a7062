-- uses: trades
SELECT *, CASE WHEN is_buyer_maker THEN (high - notional / volume) / high
               ELSE (notional / volume - low) / low END AS slippage
FROM (
    SELECT symbol, transact_time, is_buyer_maker, count(*) AS trade_count, sum(quantity) AS volume,
           sum(notional) AS notional, min(price) AS low, max(price) AS high
    FROM trades
    GROUP BY symbol, transact_time, is_buyer_maker
    HAVING count(DISTINCT price) > 1
)
