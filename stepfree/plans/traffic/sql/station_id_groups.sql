WITH RECURSIVE sightings AS (
    SELECT station, code_stif_res, code_stif_arret, max((loaded_at, row_ord)) AS last_seen
    FROM typed WHERE station > 0 GROUP BY ALL
),
links AS (
    SELECT a.station, b.station AS linked FROM sightings a JOIN sightings b USING (code_stif_res, code_stif_arret)
),
reached (origin, station) AS (
    SELECT station, station FROM sightings
    UNION
    SELECT origin, linked FROM reached JOIN links USING (station)
)
SELECT origin AS id_zdc, min(station) AS group_id, count(DISTINCT station) AS group_size,
       last(station ORDER BY last_seen) AS current_id_zdc
FROM reached JOIN sightings USING (station)
GROUP BY origin
