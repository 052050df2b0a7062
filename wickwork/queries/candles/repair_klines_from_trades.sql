-- uses: prices, trades
SELECT symbol, open_time, close, 'candle' AS origin FROM prices
UNION ALL
SELECT symbol, open_time, last(price ORDER BY transact_time, agg_trade_id), 'trade'
FROM trades ANTI JOIN prices USING (symbol, open_time)
GROUP BY symbol, open_time
