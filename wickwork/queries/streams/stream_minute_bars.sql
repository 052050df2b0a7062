-- uses: minute_trade_features
SELECT symbol, open_time, open, high, low, close, volume, trade_count FROM minute_trade_features
