-- uses: decoded_pages
SELECT fetch_id, snapshot_date, page_no, status,
       CASE WHEN status = 'ok'
            THEN len([coin FOR coin IN elements IF json_type(coin, '$.quote.USD') = 'OBJECT']) END AS collected
FROM decoded_pages
