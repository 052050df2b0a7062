-- uses: prices
SELECT symbol, min(open_time) AS run_start, max(open_time) AS run_end, count(*) AS minutes, close
FROM (SELECT *, open_time - 60000 * row_number() OVER (PARTITION BY symbol, close ORDER BY open_time) AS run
      FROM prices)
GROUP BY symbol, close, run
HAVING count(*) >= 10
