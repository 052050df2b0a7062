-- uses: standings
WITH priced AS (SELECT * REPLACE (CASE WHEN isfinite(price) AND price > 0 THEN price END AS price) FROM standings)
SELECT s.snapshot_date, s.symbol, s.rank, p.rank AS previous_rank, p.rank - s.rank AS places_gained,
       (w1.price - s.price) / s.price AS return_1w, (w4.price - s.price) / s.price AS return_4w
FROM priced s
LEFT JOIN priced p ON p.symbol = s.symbol AND p.day = s.day - 7
LEFT JOIN priced w1 ON w1.symbol = s.symbol AND w1.day = s.day + 7
LEFT JOIN priced w4 ON w4.symbol = s.symbol AND w4.day = s.day + 28
