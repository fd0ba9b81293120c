SELECT zdaname, zdatown, count(DISTINCT zdaid) AS areas, count(DISTINCT station) AS stations,
       row_number() OVER (ORDER BY count(DISTINCT zdaid) DESC, zdaname, zdatown) AS sort_no
FROM areas
WHERE zdaname IS NOT NULL AND zdatown IS NOT NULL
GROUP BY zdaname, zdatown
