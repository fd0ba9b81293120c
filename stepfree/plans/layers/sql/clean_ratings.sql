SELECT row_ord AS rating_ord, area_id AS zdaid, accessibility_level_id, accessibility_level_name FROM ratings
