-- uses: candles
SELECT *, sum(effective_fixes) OVER (PARTITION BY bar_interval ORDER BY days_late)
          / nullif(sum(effective_fixes) OVER (PARTITION BY bar_interval), 0) AS settled_share
FROM (
    SELECT bar_interval, (received_at::DATE - epoch_ms(open_time)::DATE)::INTEGER AS days_late,
           count(*) AS fixes, count(*) FILTER (f.close IS DISTINCT FROM c.close) AS effective_fixes
    FROM (SELECT DISTINCT * FROM kline_fixes
          WHERE isfinite(close) AND open_time % 60000 = 0 AND open_time >= 0 AND open_time < 253402300800000) f
    LEFT JOIN candles c USING (symbol, bar_interval, open_time)
    GROUP BY 1, 2
)
