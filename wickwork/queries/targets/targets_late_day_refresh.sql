-- uses: forward_returns, early_candles AS source, stored_returns
SELECT symbol, bar_interval, open_time, len(changed)::INTEGER AS changed_horizons,
       changed[1]::INTEGER AS first_changed, refreshed[120] AS return_120m
FROM (
    SELECT *, [h FOR h IN range(1, 121) IF stale[h] <> refreshed[h]] AS changed
    FROM (SELECT symbol, bar_interval, open_time, s.horizon_returns AS stale, f.horizon_returns AS refreshed
          FROM stored_returns s JOIN forward_returns f USING (symbol, bar_interval, open_time)
          WHERE s.horizon_returns <> f.horizon_returns)
)
