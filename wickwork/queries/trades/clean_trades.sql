-- uses: trades
SELECT * EXCLUDE (open_time, notional) FROM trades
