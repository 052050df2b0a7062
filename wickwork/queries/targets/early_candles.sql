-- uses: candles
SELECT * FROM candles WHERE file_date <= DATE '2022-04-30'
