-- uses: trades
WITH ticks AS (
    SELECT symbol, transact_time, last(price ORDER BY agg_trade_id) AS price FROM trades GROUP BY ALL
), probes AS (
    SELECT *, unnest([1000, 60000, 900000]) AS delay, max(transact_time) OVER (PARTITION BY symbol) AS last_time
    FROM trades
), moves AS (
    SELECT p.symbol, p.agg_trade_id, p.transact_time, delay,
           CASE WHEN p.transact_time + delay <= last_time
                THEN (k.price - p.price) / p.price * CASE WHEN is_buyer_maker THEN -1 ELSE 1 END END AS markout
    FROM probes p ASOF JOIN ticks k ON k.symbol = p.symbol AND p.transact_time + delay >= k.transact_time
)
SELECT symbol, agg_trade_id, transact_time, max(markout) FILTER (delay = 1000) AS markout_1s,
       max(markout) FILTER (delay = 60000) AS markout_1m, max(markout) FILTER (delay = 900000) AS markout_15m
FROM moves
GROUP BY ALL
