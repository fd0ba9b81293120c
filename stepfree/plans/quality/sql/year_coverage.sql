SELECT *, dayofyear(make_date(data_year, 12, 31)) - days_present AS days_missing,
       files > 0 AND row_count > 0 AS is_present
FROM (
    SELECT data_year,
           (SELECT count(DISTINCT source_file) FROM typed WHERE contains(source_file, data_year::VARCHAR)) AS files,
           (SELECT count(*) FROM typed WHERE year(traffic_day) = data_year) AS row_count,
           (SELECT count(DISTINCT traffic_day) FROM typed WHERE year(traffic_day) = data_year) AS days_present
    FROM range(2015, 2025) years (data_year)
)
