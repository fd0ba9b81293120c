WITH traced AS (
    SELECT *, CASE WHEN station IS NULL THEN 'no_station'
                   WHEN NOT EXISTS (FROM areas WHERE station = v.station) THEN 'unknown_station'
                   WHEN NOT EXISTS (FROM kept_areas WHERE station = v.station) THEN 'type_not_kept'
                   WHEN NOT EXISTS (FROM rated_areas WHERE station = v.station) THEN 'unrated'
                   ELSE 'in_silver' END AS outcome
    FROM typed_2024 v
)
SELECT outcome, count(row_ord) AS row_count, count(DISTINCT station) AS stations,
       coalesce(sum(entries), 0) AS total_count,
       100 * row_count / (SELECT nullif(count(*), 0) FROM typed_2024) AS row_pct,
       100 * total_count / (SELECT nullif(sum(entries), 0) FROM typed_2024) AS traffic_pct
FROM unnest(['no_station', 'unknown_station', 'type_not_kept', 'unrated', 'in_silver']) outcomes (outcome)
LEFT JOIN traced USING (outcome)
GROUP BY outcome
