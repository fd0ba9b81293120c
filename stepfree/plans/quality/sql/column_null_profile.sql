WITH missing AS (
    SELECT 'validations' AS table_name, * FROM (
        SELECT count(*) AS row_count, count(*) - count(COLUMNS(*))
        FROM (SELECT * REPLACE (CASE WHEN NOT isnan(id_zdc) THEN id_zdc END AS id_zdc) FROM validations)
    ) UNPIVOT (missing_values FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'stop_areas', * FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM stop_areas)
    UNPIVOT (missing_values FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'accessibility', * FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM accessibility)
    UNPIVOT (missing_values FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT table_name, column_name, ordinal_position::BIGINT AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       row_count, missing_values, 100 * missing_values / nullif(row_count, 0) AS missing_pct
FROM missing JOIN information_schema.columns USING (table_name, column_name)
