SELECT a.row_ord, zdaid, zdcid, zdaname, zdatown, count(r.row_ord) AS ratings,
       min(accessibility_level_id) AS lowest_level
FROM areas a LEFT JOIN ratings r ON area_id = zdaid
WHERE zdatype IS NULL
GROUP BY ALL
