-- uses: price_returns
SELECT symbol, open_time, horizon, forward_return FROM price_returns WHERE horizon IN (1, 5, 15, 30, 60, 120)
