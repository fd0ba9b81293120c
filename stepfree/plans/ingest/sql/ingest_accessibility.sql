SELECT page_id, record_no, stop_point_id, accessibility_level_id, accessibility_level_name, commentaire
FROM exported_ratings
WHERE fetched_at = (SELECT max(fetched_at) FROM json_exports WHERE dataset = 'accessibility')
