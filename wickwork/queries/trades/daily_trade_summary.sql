-- uses: trades
SELECT symbol, file_date, count(*) AS trade_count, count(DISTINCT open_time) AS active_minutes,
       sum(t.notional) AS notional, sum(t.notional) / sum(quantity) AS vwap, median(t.notional) AS median_notional,
       coalesce(sum(t.notional) FILTER (NOT is_buyer_maker), 0) / sum(t.notional) AS buy_share,
       sum(t.notional) / sum(sum(t.notional)) OVER (PARTITION BY file_date) AS market_share
FROM trades t
GROUP BY symbol, file_date
