WITH
-- Every validation with its station, day and count.
typed AS (
    SELECT *,
           CASE WHEN isfinite(id_zdc) AND id_zdc = floor(id_zdc) AND abs(id_zdc) < 2 ** 53
                THEN id_zdc::BIGINT END AS station,
           CASE WHEN regexp_full_match(jour, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(jour, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(jour, '[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}')
                THEN try_strptime(jour, '%d/%m/%Y')::DATE END AS traffic_day,
           CASE WHEN regexp_full_match(trim(nb_vald, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(nb_vald AS DOUBLE))
                THEN try_cast(nb_vald AS DOUBLE) END AS entries,
           code_stif_res IS NOT NULL AND code_stif_arret IS NOT NULL AS has_stop
    FROM validations
),
typed_2024 AS (
    SELECT * FROM typed WHERE contains(source_file, '2024')
),
areas AS (
    SELECT * EXCLUDE (number),
           CASE WHEN regexp_full_match(trim(zdcid, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND number = floor(number) AND abs(number) < 2 ** 53
                THEN number::BIGINT END AS station
    FROM (SELECT *, try_cast(zdcid AS DOUBLE) AS number FROM stop_areas)
),
kept_areas AS (
    SELECT * FROM areas WHERE station IS NOT NULL AND zdatype IN ('metroStation', 'railStation', 'liftStation')
),
ratings AS (
    SELECT *, string_split(stop_point_id, ':')[-1] AS area_id FROM accessibility
),
rated_areas AS (
    SELECT a.* EXCLUDE (row_ord), a.row_ord AS area_ord, r.row_ord AS rating_ord,
           r.accessibility_level_id, r.accessibility_level_name
    FROM kept_areas a JOIN ratings r ON r.area_id = a.zdaid
),
worst_areas AS (
    SELECT station, accessibility_level_id AS score_pmr, accessibility_level_name AS score_pmr_label,
           zdaname, zdatown, zdatype, x_m, y_m
    FROM rated_areas
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY accessibility_level_id, area_ord, rating_ord) = 1
),
first_rows_2024 AS (
    SELECT * FROM typed_2024
    WHERE station IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, jour, categorie_titre ORDER BY row_ord) = 1
),
totals AS (
    SELECT station, coalesce(sum(entries), 0) AS total_validations FROM first_rows_2024 GROUP BY station
),
stop_totals AS (
    SELECT station, coalesce(sum(entries), 0) AS stop_total
    FROM (
        SELECT * FROM typed_2024
        QUALIFY row_number() OVER (
            PARTITION BY station, jour, categorie_titre, code_stif_res, code_stif_arret ORDER BY row_ord
        ) = 1
    )
    GROUP BY station
),
ranking AS (
    SELECT station AS id_zdc, *,
           row_number() OVER (ORDER BY score_pmr, total_validations DESC, station) AS rank_priorite
    FROM worst_areas JOIN totals USING (station)
),
-- The objects of every export page that is a JSON array of objects.
export_records AS (
    SELECT dataset, fetched_at, page_id, generate_subscripts(items, 1) AS record_no, unnest(items) AS record
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
        FROM json_exports
    )
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
),
-- The same, with maps from field name to its value as text and as a whole number.
export_values AS (
    SELECT dataset, fetched_at, page_id, record_no,
           map(list(key), list(CASE WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN value ->> '$' END)) AS texts,
           map(list(key), list(CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND try_cast(value AS DOUBLE) % 1 = 0
                                    THEN try_cast(value AS BIGINT) END)) AS numbers
    FROM export_records, json_each(record)
    GROUP BY ALL
),
exported_areas AS (
    SELECT fetched_at, page_id, record_no, texts['zdaid'] AS zdaid, texts['zdcid'] AS zdcid,
           texts['zdaname'] AS zdaname, texts['zdatown'] AS zdatown, texts['zdatype'] AS zdatype,
           numbers['x_m'] AS x_m, numbers['y_m'] AS y_m
    FROM export_records LEFT JOIN export_values USING (dataset, fetched_at, page_id, record_no)
    WHERE dataset = 'stop_areas'
),
exported_ratings AS (
    SELECT fetched_at, page_id, record_no, texts['stop_point_id'] AS stop_point_id,
           numbers['accessibility_level_id'] AS accessibility_level_id,
           texts['accessibility_level_name'] AS accessibility_level_name, texts['commentaire'] AS commentaire,
           string_split(texts['stop_point_id'], ':')[-1] AS area_id
    FROM export_records LEFT JOIN export_values USING (dataset, fetched_at, page_id, record_no)
    WHERE dataset = 'accessibility'
),
snapshots AS (
    SELECT *, lag(fetched_at) OVER in_time AS previous_at, lead(fetched_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT dataset, fetched_at FROM json_exports)
    WINDOW in_time AS (PARTITION BY dataset ORDER BY fetched_at)
)
