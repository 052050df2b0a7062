-- uses: decoded_pages
SELECT fetch_id, is_latest, snapshot_date, page_no, (place - 1)::INTEGER AS pos,
       CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS BIGINT) END AS rank,
       json_extract_string(coin, '$.name') AS name, json_extract_string(coin, '$.symbol') AS symbol,
       numbers[2] AS market_cap, numbers[3] AS price, numbers[4] AS volume24h,
       numbers[5] AS percent_change_24h, numbers[6] AS percent_change_7d, numbers[7] AS circulating_supply
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(trim(text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trim(text)::DOUBLE END
        FOR text IN json_extract_string(coin, [
            '$.cmcRank', '$.quote.USD.marketCap', '$.quote.USD.price', '$.quote.USD.volume24h',
            '$.quote.USD.percentChange24h', '$.quote.USD.percentChange7d', '$.circulatingSupply'])
    ] AS numbers
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS coin, generate_subscripts(elements, 1) AS place
          FROM decoded_pages WHERE status = 'ok' AND on_calendar)
    WHERE json_type(coin, '$.quote.USD') = 'OBJECT'
)
