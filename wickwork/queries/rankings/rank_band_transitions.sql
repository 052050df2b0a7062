-- uses: standings
SELECT weeks_ahead, s.band AS from_band, coalesce(later.band, 'unlisted') AS to_band, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY weeks_ahead, s.band) AS probability
FROM (SELECT *, unnest([1, 4]) AS weeks_ahead FROM standings) s
LEFT JOIN standings later ON later.symbol = s.symbol AND later.day = s.day + 7 * weeks_ahead
WHERE s.day + 7 * weeks_ahead IN (SELECT day FROM standings)
GROUP BY weeks_ahead, s.band, later.band
