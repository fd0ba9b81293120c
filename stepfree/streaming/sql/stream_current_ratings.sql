SELECT area_id, fetched_at, accessibility_level_id, accessibility_level_name
FROM exported_ratings
WHERE area_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_id ORDER BY fetched_at DESC, accessibility_level_id, page_id, record_no
) = 1
