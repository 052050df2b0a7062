-- uses: prices, price_returns
SELECT symbol, file_date, open_time, min(horizon) FILTER (abs(forward_return) >= 0.01) AS minutes_to_touch,
       arg_min(forward_return, horizon) FILTER (abs(forward_return) >= 0.01) AS touch_return,
       CASE WHEN touch_return > 0 THEN 'upper' WHEN touch_return < 0 THEN 'lower'
            WHEN count(horizon) = 120 THEN 'none' ELSE 'incomplete' END AS side
FROM prices LEFT JOIN price_returns USING (symbol, file_date, open_time)
GROUP BY symbol, file_date, open_time
