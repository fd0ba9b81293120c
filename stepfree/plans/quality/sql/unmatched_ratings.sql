SELECT * FROM (
    SELECT row_ord, stop_point_id, area_id,
           CASE WHEN stop_point_id IS NULL THEN 'no_id'
                WHEN NOT EXISTS (FROM areas WHERE zdaid = area_id) THEN 'unknown_area'
                WHEN NOT EXISTS (FROM kept_areas WHERE zdaid = area_id) THEN 'area_not_kept'
                WHEN NOT EXISTS (FROM kept_areas SEMI JOIN typed_2024 USING (station) WHERE zdaid = area_id)
                THEN 'no_traffic' END AS reason
    FROM ratings
)
WHERE reason IS NOT NULL
