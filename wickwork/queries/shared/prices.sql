-- uses: candles
SELECT * FROM candles WHERE bar_interval = '1m' AND isfinite(close) AND close > 0
