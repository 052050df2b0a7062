-- uses: trades
SELECT symbol, agg_trade_id, transact_time, count(*) OVER recent AS window_trades,
       sum(quantity) OVER recent AS window_volume, sum(notional) OVER recent / sum(quantity) OVER recent AS vwap
FROM trades
WINDOW recent AS (PARTITION BY symbol ORDER BY transact_time RANGE 299999 PRECEDING)
