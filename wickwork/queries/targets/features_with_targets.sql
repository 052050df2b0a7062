-- uses: forward_returns, minute_trade_features
SELECT symbol, file_date, open_time, coalesce(trade_count, 0) AS trade_count, coalesce(volume, 0) AS volume,
       vwap, buy_share, horizon_returns[1] AS return_1m, horizon_returns[5] AS return_5m,
       horizon_returns[15] AS return_15m, horizon_returns[60] AS return_60m, horizon_returns[120] AS return_120m
FROM forward_returns LEFT JOIN minute_trade_features USING (symbol, open_time)
WHERE bar_interval = '1m'
