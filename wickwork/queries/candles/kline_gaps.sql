-- uses: candles
SELECT symbol, open_time + 60000 AS gap_start,
       lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) - 60000 AS gap_end,
       (gap_end - gap_start) // 60000 + 1 AS missing_minutes
FROM candles
WHERE bar_interval = '1m'
QUALIFY gap_end >= gap_start
