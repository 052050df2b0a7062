-- uses: candles
SELECT c.symbol, c.bar_interval, c.open_time, offset_minutes, c.close,
       f.row_id IS NOT NULL AS found, f.close AS future_close
FROM (SELECT *, unnest([15, 1440]) AS offset_minutes FROM candles) c
LEFT JOIN candles f
  ON f.symbol = c.symbol AND f.bar_interval = c.bar_interval AND f.open_time = c.open_time + offset_minutes * 60000
