-- uses: classify_pages
SELECT snapshot_date, 'https://rankings.example/historical/' || snapshot_date || '/' AS source_url,
       count(fetch_id) AS page_count, count(collected) AS ok_pages, coalesce(sum(collected), 0)::BIGINT AS listing_rows,
       count(fetch_id) = 0 OR count(collected) < count(fetch_id) AS needs_fetch
FROM (SELECT strftime(day, '%Y%m%d') AS snapshot_date
      FROM generate_series(DATE '2020-02-01', DATE '2026-02-01', INTERVAL 7 DAY) t(day))
LEFT JOIN (SELECT * FROM classify_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY snapshot_date, page_no))
USING (snapshot_date)
GROUP BY snapshot_date
