WITH sources AS (
    SELECT station, area_ord, rating_ord, accessibility_level_id AS score_pmr
    FROM rated_areas
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY accessibility_level_id, area_ord, rating_ord) = 1
)
SELECT station AS id_zdc, source_file, count(*) AS bronze_rows, count(*) FILTER (is_used) AS used_rows,
       coalesce(sum(entries) FILTER (is_used), 0) AS used_validations,
       min(row_ord) FILTER (is_used) AS first_used_ord, max(row_ord) FILTER (is_used) AS last_used_ord,
       area_ord, rating_ord, score_pmr
FROM (SELECT *, row_ord IN (SELECT row_ord FROM first_rows_2024) AS is_used FROM typed_2024)
JOIN sources USING (station)
GROUP BY ALL
