-- uses: trades
SELECT symbol, bar_no, min(transact_time) AS start_time, max(transact_time) AS end_time,
       first(price ORDER BY transact_time, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY transact_time, agg_trade_id) AS close, count(*) AS trade_count, sum(whole)::BIGINT AS units
FROM (
    SELECT *, ((sum(whole) OVER (PARTITION BY symbol ORDER BY transact_time, agg_trade_id) - whole) // 50000)::BIGINT
              AS bar_no
    FROM (SELECT *, floor(notional)::BIGINT AS whole FROM trades)
)
GROUP BY symbol, bar_no
