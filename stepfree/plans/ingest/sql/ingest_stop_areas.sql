SELECT page_id, record_no, zdaid, zdcid, zdaname, zdatown, zdatype, x_m, y_m
FROM exported_areas
WHERE fetched_at = (SELECT max(fetched_at) FROM json_exports WHERE dataset = 'stop_areas')
