-- uses: clean_trades, normalize_trade_lines
WITH incoming AS (
    SELECT symbol, agg_trade_id, file_date, transact_time, price, quantity, is_buyer_maker
    FROM normalize_trade_lines
    WHERE agg_trade_id IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY line_id DESC) = 1
)
SELECT i.*,
       CASE WHEN s.price IS NULL THEN 'inserted'
            WHEN (s.file_date, s.transact_time, s.price, s.quantity, s.is_buyer_maker)
               = (i.file_date, i.transact_time, i.price, i.quantity, i.is_buyer_maker) THEN 'kept'
            ELSE 'updated' END AS change
FROM incoming i LEFT JOIN clean_trades s USING (symbol, agg_trade_id)
UNION ALL
SELECT *, 'kept' FROM clean_trades ANTI JOIN incoming USING (symbol, agg_trade_id)
