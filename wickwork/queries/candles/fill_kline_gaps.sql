-- uses: prices
SELECT symbol, open_time + age * 60000 AS open_time, arg_min(close, age) AS close, min(age)::INTEGER AS age_minutes
FROM (SELECT *, unnest(range(121)) AS age, max(open_time) OVER (PARTITION BY symbol) AS last_time FROM prices) p
WHERE p.open_time + age * 60000 <= last_time
GROUP BY 1, 2
