-- uses: stored_days
SELECT symbol, bar_interval, file_date, object_key AS source_key,
       regexp_replace(object_key, '^raw/klines', 'targets/forward_returns') AS target_key,
       EXISTS (FROM stored_days n WHERE n.dataset = 'klines' AND n.symbol = s.symbol
               AND n.bar_interval = s.bar_interval AND n.file_date = s.file_date + 1) AS has_next_day
FROM stored_days s
ANTI JOIN (FROM stored_days WHERE dataset = 'targets') USING (symbol, bar_interval, file_date)
WHERE dataset = 'klines' AND file_date BETWEEN DATE '2020-02-01' AND DATE '2026-02-01'
