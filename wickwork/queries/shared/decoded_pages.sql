WITH scripts AS (
    SELECT *, regexp_extract_all(html,
        '(?s)<(?i:script)(?:\s[^>]*)?\s(?i:id)\s*=\s*(?:"__NEXT_DATA__"[^>]*|''__NEXT_DATA__''[^>]*|'
        || '__NEXT_DATA__(?:\s[^>]*)?)>(.*?)</(?i:script)', 1)[1] AS script
    FROM snapshot_pages
), documents AS (
    SELECT *, try_cast(script AS JSON) AS document FROM scripts
), texts AS (
    SELECT *, json_type(document, '$.props.initialState') AS state_type,
           json_extract_string(document, '$.props.initialState') AS state_text
    FROM documents
), states AS (
    SELECT *, try_cast(state_text AS JSON) AS state,
           json_type(try_cast(state_text AS JSON), '$.cryptocurrency.listingHistorical.data') AS listing_type
    FROM texts
)
SELECT fetch_id, snapshot_date, page_no,
       CASE WHEN status_code IS NULL THEN 'not_fetched'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN script IS NULL THEN 'no_script'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(document, '$.props') <> 'OBJECT'
                THEN 'bad_json'
            WHEN state_text IS NULL OR state_text = ''
                OR (state_type <> 'VARCHAR' AND state_text IN ('false', '0', '0.0', '-0.0', '[]', '{}'))
                THEN 'empty_state'
            WHEN state_type <> 'VARCHAR' OR state IS NULL THEN 'bad_state'
            WHEN listing_type IS NULL OR listing_type NOT IN ('ARRAY', 'OBJECT', 'VARCHAR') THEN 'no_listing'
            ELSE 'ok' END AS status,
       json_extract(state, '$.cryptocurrency.listingHistorical.data[*]') AS elements,
       snapshot_date IN (SELECT strftime(day, '%Y%m%d')
                         FROM generate_series(DATE '2020-02-01', DATE '2026-02-01', INTERVAL 7 DAY) t(day))
           AS on_calendar,
       fetch_id = max(fetch_id) OVER (PARTITION BY snapshot_date, page_no) AS is_latest
FROM states
