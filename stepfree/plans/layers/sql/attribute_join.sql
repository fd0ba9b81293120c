SELECT station AS id_zdc, area_ord, rating_ord, zdaid, zdaname, zdatown, zdatype,
       accessibility_level_id, accessibility_level_name
FROM rated_areas
