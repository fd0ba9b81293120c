WITH first_areas AS (
    SELECT * FROM kept_areas QUALIFY row_number() OVER (PARTITION BY station ORDER BY row_ord) = 1
)
SELECT a.station AS id_zdc, a.zdaname, a.zdatown, a.zdatype,
       CASE WHEN w.station IS NULL THEN 'no_rating' ELSE 'null_level' END AS reason, total_validations,
       row_number() OVER (ORDER BY total_validations DESC, a.station) AS survey_rank
FROM first_areas a JOIN totals USING (station) LEFT JOIN worst_areas w ON w.station = a.station
WHERE score_pmr IS NULL
