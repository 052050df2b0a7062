-- uses: forward_returns, upsert_kline_fixes AS source, stored_returns
SELECT s.*
FROM stored_returns s LEFT JOIN forward_returns f USING (symbol, bar_interval, open_time)
QUALIFY bool_or(s.horizon_returns IS DISTINCT FROM f.horizon_returns)
        OVER (PARTITION BY symbol, bar_interval, s.file_date)
