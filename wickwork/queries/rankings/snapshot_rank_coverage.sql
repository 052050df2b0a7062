-- uses: rankings_job
SELECT snapshot_date, count(*) AS listings, count(*) - count(place) AS unranked, max(place) AS worst_rank,
       coalesce(max(place), 0) - count(DISTINCT place) AS missing_ranks,
       count(DISTINCT place) FILTER (holders > 1) AS shared_ranks
FROM (
    SELECT snapshot_date, CASE WHEN rank >= 1 THEN rank END AS place,
           count(*) OVER (PARTITION BY snapshot_date, rank) AS holders
    FROM rankings_job
)
GROUP BY snapshot_date
