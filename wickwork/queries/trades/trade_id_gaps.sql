SELECT symbol, agg_trade_id + 1 AS first_missing, next_id - 1 AS last_missing,
       next_id - agg_trade_id - 1 AS missing_count, transact_time AS time_before, time_after
FROM (
    SELECT *, lead(agg_trade_id) OVER by_number AS next_id, lead(transact_time) OVER by_number AS time_after
    FROM (SELECT DISTINCT symbol, agg_trade_id, transact_time FROM agg_trades)
    WINDOW by_number AS (PARTITION BY symbol ORDER BY agg_trade_id)
)
WHERE next_id - 1 > agg_trade_id
