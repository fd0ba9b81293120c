WITH first_rows AS (
    SELECT *, upper(regexp_replace(strip_accents(zdaname), '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM areas
    QUALIFY row_number() OVER (PARTITION BY zdaid ORDER BY row_ord) = 1
)
SELECT a.zdaid AS zdaid_a, b.zdaid AS zdaid_b, sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) AS distance_m,
       coalesce(a.station = b.station, false) AS same_station
FROM first_rows a JOIN first_rows b USING (folded, zdatype)
WHERE a.zdaid < b.zdaid AND folded <> '' AND distance_m <= 50
