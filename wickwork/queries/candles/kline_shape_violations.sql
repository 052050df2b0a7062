-- uses: candles
SELECT symbol, bar_interval, open_time,
       CASE WHEN len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0]) < 4 THEN 'bad_price'
            WHEN low > high THEN 'low_above_high'
            WHEN close < low OR close > high THEN 'close_outside_range'
            WHEN open < low OR open > high THEN 'open_outside_range'
            WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume'
            WHEN taker_buy_volume IS NULL OR taker_buy_volume NOT BETWEEN 0 AND volume THEN 'bad_taker_volume'
       END AS reason,
       nullif(open, 'nan'::DOUBLE) AS open, nullif(high, 'nan'::DOUBLE) AS high, nullif(low, 'nan'::DOUBLE) AS low,
       close, nullif(volume, 'nan'::DOUBLE) AS volume, nullif(taker_buy_volume, 'nan'::DOUBLE) AS taker_buy_volume
FROM candles
WHERE reason IS NOT NULL
