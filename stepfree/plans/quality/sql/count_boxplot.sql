WITH box AS (
    SELECT count(entries) AS value_count, quantile_cont(entries, 0.25) AS q1, quantile_cont(entries, 0.5) AS q2,
           quantile_cont(entries, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM typed_2024
)
SELECT value_count, q1, q2, q3,
       (SELECT min(entries) FROM typed_2024 WHERE entries BETWEEN low AND high) AS whisker_low,
       (SELECT max(entries) FROM typed_2024 WHERE entries BETWEEN low AND high) AS whisker_high,
       (SELECT count(*) FROM typed_2024 WHERE entries < low) AS outliers_low,
       (SELECT count(*) FROM typed_2024 WHERE entries > high) AS outliers_high
FROM box
