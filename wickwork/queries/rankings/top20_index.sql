-- uses: standings
WITH kept AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS week_no
    FROM standings
    WHERE isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0
), periods AS (
    SELECT k.snapshot_date, count(p.symbol) AS members,
           coalesce(sum(p.market_cap * (k.price - p.price) / p.price) / sum(p.market_cap), 0) AS period_return
    FROM kept k LEFT JOIN kept p ON p.symbol = k.symbol AND p.week_no = k.week_no - 1 AND p.rank <= 20
    GROUP BY k.snapshot_date
)
SELECT *, 100 * product(1 + period_return) OVER (ORDER BY snapshot_date) AS index_level FROM periods
