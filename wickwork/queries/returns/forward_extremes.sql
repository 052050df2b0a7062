-- uses: prices
SELECT p.symbol, p.open_time, count(*)::INTEGER AS future_minutes,
       (max(f.close) - p.close) / p.close AS max_return, (min(f.close) - p.close) / p.close AS min_return,
       arg_min(h, (-f.close, h))::INTEGER AS minutes_to_max, arg_min(h, (f.close, h))::INTEGER AS minutes_to_min
FROM (SELECT *, unnest(range(1, 121)) AS h FROM prices) p
JOIN prices f ON f.symbol = p.symbol AND f.open_time = p.open_time + h * 60000
GROUP BY p.symbol, p.open_time, p.close
