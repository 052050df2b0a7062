-- uses: price_returns, minute_trade_features
SELECT symbol, horizon, count(*) AS observations,
       CASE WHEN min(buy_share) < max(buy_share) AND min(forward_return) < max(forward_return)
            THEN corr(buy_share, forward_return) END AS correlation
FROM price_returns JOIN minute_trade_features USING (symbol, open_time)
GROUP BY symbol, horizon
HAVING count(*) >= 30
