-- uses: trades
SELECT symbol, open_time, first(price ORDER BY transact_time, agg_trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY transact_time, agg_trade_id) AS close, count(*) AS trade_count,
       sum(quantity) AS volume, sum(notional) / sum(quantity) AS vwap,
       coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) / sum(quantity) AS buy_share,
       max(quantity) / sum(quantity) AS largest_share, count(*) FILTER (price <> previous_price) AS price_changes,
       max(transact_time - previous_time) AS longest_pause_ms
FROM (
    SELECT *, lag(price) OVER in_minute AS previous_price, lag(transact_time) OVER in_minute AS previous_time
    FROM trades
    WINDOW in_minute AS (PARTITION BY symbol, open_time ORDER BY transact_time, agg_trade_id)
)
GROUP BY symbol, open_time
