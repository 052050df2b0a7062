-- uses: candles
SELECT symbol, bar_interval, file_date, open_time, row_id, close FROM candles
