-- uses: prices, trades
SELECT symbol, file_date,
       count(*) FILTER (close IS NOT NULL AND last_price IS NOT NULL) AS both_minutes,
       count(*) FILTER (last_price IS NULL) AS candle_only,
       count(*) FILTER (close IS NULL) AS trades_only,
       count(*) FILTER (close <> last_price) AS close_mismatches
FROM prices
FULL JOIN (SELECT symbol, file_date, open_time, last(price ORDER BY transact_time, agg_trade_id) AS last_price
           FROM trades GROUP BY ALL) USING (symbol, file_date, open_time)
GROUP BY ALL
