SELECT symbol, file_date, count(*) AS row_count, count(*) - count(transact_time) AS null_times,
       count(*) FILTER (misfiled) AS wrong_rows, count(*) FILTER (NOT misfiled) = count(*) AS passed,
       coalesce(string_agg(DISTINCT seen, ',' ORDER BY seen), '') AS dates_seen
FROM (
    SELECT *, transact_time < epoch_ms(file_date) OR transact_time >= epoch_ms(file_date) + 86400000 AS misfiled,
           CASE WHEN transact_time < 0 OR transact_time >= 253402300800000 THEN 'invalid'
                ELSE epoch_ms(transact_time)::DATE::VARCHAR END AS seen
    FROM agg_trades
)
GROUP BY symbol, file_date
