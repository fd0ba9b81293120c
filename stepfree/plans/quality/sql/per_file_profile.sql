SELECT source_file, count(*) AS row_count, count(DISTINCT station) AS stations,
       count(DISTINCT traffic_day) AS distinct_days, min(traffic_day) AS first_day, max(traffic_day) AS last_day,
       count(*) - count(entries) AS missing_counts, coalesce(sum(entries), 0) AS total_count
FROM typed
GROUP BY source_file
