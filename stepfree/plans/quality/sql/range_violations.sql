SELECT source_file, count(*) AS row_count,
       count(*) FILTER (entries = 0) AS zero_counts, count(*) FILTER (entries < 0) AS negative_counts,
       count(*) FILTER (traffic_day < DATE '2024-01-01') AS early_days,
       count(*) FILTER (traffic_day > DATE '2024-12-31') AS future_days,
       count(*) FILTER (traffic_day IS NULL) AS missing_days
FROM typed_2024
GROUP BY source_file
