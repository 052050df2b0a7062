-- uses: trades, candles
SELECT symbol, agg_trade_id, transact_time, price, low, high
FROM trades JOIN candles USING (symbol, open_time)
WHERE bar_interval = '1m' AND isfinite(low) AND isfinite(high) AND (price < low OR price > high)
