-- uses: price_returns
SELECT symbol, hour(epoch_ms(open_time))::INTEGER AS utc_hour, count(*) AS observations,
       avg(abs(forward_return)) AS mean_abs_return,
       avg(abs(forward_return)) / nullif(any_value(overall), 0) AS relative_activity
FROM (SELECT *, avg(abs(forward_return)) OVER (PARTITION BY symbol) AS overall FROM price_returns WHERE horizon = 1)
GROUP BY 1, 2
