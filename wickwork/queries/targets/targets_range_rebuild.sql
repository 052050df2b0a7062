-- uses: forward_returns, source_days
SELECT forward_returns.*
FROM forward_returns JOIN source_days USING (symbol, bar_interval, file_date)
WHERE bar_interval = '1m' AND file_date BETWEEN DATE '2022-04-30' AND DATE '2022-05-01' AND NOT failed
