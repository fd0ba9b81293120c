SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(*) - count(known.station) AS orphan_rows,
       count(*) - count(entries) AS missing_counts, count(*) FILTER (loaded_at::DATE - traffic_day > 210) AS late_rows,
       100 * count(known.station) / count(*) AS coverage_pct
FROM typed LEFT JOIN (SELECT DISTINCT station FROM areas) known ON known.station = typed.station
GROUP BY ALL
