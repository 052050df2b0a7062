-- uses: price_returns
SELECT file_date, (row_number() OVER (PARTITION BY file_date ORDER BY abs(forward_return) DESC, symbol))::INTEGER AS place,
       symbol, open_time, forward_return
FROM (SELECT * FROM price_returns WHERE horizon = 60
      QUALIFY row_number() OVER (PARTITION BY symbol, file_date ORDER BY abs(forward_return) DESC, open_time) = 1)
QUALIFY place <= 10
