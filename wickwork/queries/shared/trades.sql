SELECT DISTINCT symbol, agg_trade_id, file_date, transact_time, price, quantity, is_buyer_maker,
       transact_time - ((transact_time % 60000) + 60000) % 60000 AS open_time,
       price * quantity AS notional
FROM agg_trades
WHERE transact_time >= epoch_ms(file_date) AND transact_time < epoch_ms(file_date) + 86400000
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0 AND is_buyer_maker IS NOT NULL
