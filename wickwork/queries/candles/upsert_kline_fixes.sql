-- uses: candles
WITH winners AS (
    SELECT * FROM kline_fixes
    WHERE isfinite(close) AND open_time % 60000 = 0 AND open_time >= 0 AND open_time < 253402300800000
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, open_time
                               ORDER BY received_at DESC, fix_id DESC) = 1
)
SELECT symbol, bar_interval, epoch_ms(open_time)::DATE AS file_date, open_time, coalesce(w.close, c.close) AS close,
       CASE WHEN c.row_id IS NULL THEN 'inserted'
            WHEN w.close IS NOT NULL AND w.close IS DISTINCT FROM c.close THEN 'updated'
            ELSE 'kept' END AS change
FROM candles c FULL JOIN winners w USING (symbol, bar_interval, open_time)
