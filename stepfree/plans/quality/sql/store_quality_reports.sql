SELECT data_year::VARCHAR AS run_id, check_name, row_count, 100 * row_count / nullif(all_rows, 0) AS row_pct
FROM (
    SELECT data_year, count(row_ord) AS all_rows, count(row_ord) AS "rows",
           count(row_ord) - count(entries) AS missing_counts, count(row_ord) - count(traffic_day) AS missing_days,
           count(row_ord) - count(v.station) AS no_station, count(row_ord) - count(known.station) AS orphan_rows
    FROM range(2015, 2025) years (data_year)
    LEFT JOIN typed v ON contains(source_file, data_year::VARCHAR)
    LEFT JOIN (SELECT DISTINCT station FROM areas) known ON known.station = v.station
    GROUP BY data_year
) UNPIVOT (row_count FOR check_name IN ("rows", missing_counts, missing_days, no_station, orphan_rows))
