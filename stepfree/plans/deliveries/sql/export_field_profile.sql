WITH sizes AS (
    SELECT dataset, fetched_at, count(*) AS records FROM export_records GROUP BY ALL
),
fields AS (
    SELECT dataset, fetched_at, key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM export_records, json_each(record)
)
SELECT dataset, fetched_at, field_name, records, records - count(*) AS absent_values,
       count(*) - count(kind) AS null_values, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_kinds
FROM fields JOIN sizes USING (dataset, fetched_at)
GROUP BY dataset, fetched_at, field_name, records
