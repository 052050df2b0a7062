-- uses: trades
SELECT symbol, (floor(transact_time / 300000)::BIGINT - back) * 300000 AS window_start, count(*) AS trade_count,
       coalesce(sum(notional) FILTER (NOT is_buyer_maker), 0) AS buy_notional,
       coalesce(sum(notional) FILTER (is_buyer_maker), 0) AS sell_notional
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM trades)
GROUP BY 1, 2
