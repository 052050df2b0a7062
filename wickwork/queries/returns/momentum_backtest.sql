-- uses: prices
WITH hourly AS (SELECT *, dense_rank() OVER (ORDER BY open_time) AS step FROM prices WHERE open_time % 3600000 = 0),
ranked AS (
    SELECT p.symbol, p.step, (f.close - p.close) / p.close AS ahead, count(*) OVER (PARTITION BY p.step) AS n,
           row_number() OVER (PARTITION BY p.step ORDER BY (p.close - b.close) / b.close DESC, p.symbol) AS place
    FROM hourly p
    JOIN hourly b ON b.symbol = p.symbol AND b.open_time = p.open_time - 3600000
    LEFT JOIN hourly f ON f.symbol = p.symbol AND f.open_time = p.open_time + 3600000
),
weights AS (
    SELECT *, CASE WHEN place <= n // 5 THEN 1 / (n // 5) WHEN place > n - n // 5 THEN -1 / (n // 5) ELSE 0 END AS w
    FROM ranked
),
steps AS (
    SELECT step, count(w) AS candidates, count(*) FILTER (w <> 0 AND ahead IS NULL) AS unpriced,
           sum(w * ahead) FILTER (w <> 0) AS gross, sum(abs(coalesce(w, 0) - coalesce(earlier, 0))) AS traded
    FROM weights FULL JOIN (SELECT symbol, step + 1 AS step, w AS earlier FROM weights) USING (symbol, step)
    GROUP BY step
)
SELECT *, product(1 + net_return) OVER (ORDER BY open_time) AS equity
FROM (
    SELECT open_time, coalesce(candidates, 0) AS candidates, coalesce(unpriced, 0) AS unpriced,
           coalesce(gross, 0) AS gross_return, coalesce(traded, 0) AS turnover,
           gross_return - 0.001 * turnover AS net_return
    FROM (SELECT DISTINCT open_time, step FROM hourly) LEFT JOIN steps USING (step)
)
