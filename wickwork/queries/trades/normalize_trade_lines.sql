WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(csv_line, ',')] AS f FROM trade_lines
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN try_cast(x AS BIGINT) END FOR x IN f[:7]] AS whole,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN x::DOUBLE END
            FOR x IN f[:7]] AS number
    FROM split
)
SELECT line_id, symbol, file_date,
       CASE WHEN coalesce(trim(csv_line, ' '), '') = '' THEN 'blank'
            WHEN len(f) NOT IN (7, 8) THEN 'bad_shape'
            WHEN whole[6] IS NULL THEN 'bad_time'
            WHEN (f[2] <> '' AND number[2] IS NULL) OR (f[3] <> '' AND number[3] IS NULL) THEN 'bad_number'
            WHEN lower(f[7]) NOT IN ('true', 'false') THEN 'bad_side'
            WHEN whole[6] < epoch_ms(file_date) OR whole[6] >= epoch_ms(file_date) + 86400000 THEN 'wrong_date'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN whole[1] END AS agg_trade_id,
       CASE WHEN status = 'ok' THEN whole[6] END AS transact_time,
       CASE WHEN status = 'ok' THEN number[2] END AS price,
       CASE WHEN status = 'ok' THEN number[3] END AS quantity,
       CASE WHEN status = 'ok' THEN lower(f[7]) = 'true' END AS is_buyer_maker
FROM typed
