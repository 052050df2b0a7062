-- uses: trades
SELECT symbol, min(transact_time) AS start_time, max(transact_time) AS end_time, count(*) AS trade_count,
       sum(notional) AS notional, min(price) AS low, max(price) AS high
FROM (
    SELECT *, count(*) FILTER (pause > 5000) OVER (PARTITION BY symbol ORDER BY transact_time) AS burst
    FROM (SELECT *, transact_time - lag(transact_time) OVER (PARTITION BY symbol ORDER BY transact_time) AS pause
          FROM trades)
)
GROUP BY symbol, burst
HAVING count(*) >= 3
