WITH versions AS (
    SELECT *, try_cast(zdcid AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(trim(zdcid, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND number = floor(number) AND abs(number) < 2 ** 53
                THEN number::BIGINT END AS station
    FROM exported_areas JOIN (FROM snapshots WHERE dataset = 'stop_areas') USING (fetched_at)
    WHERE zdaid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetched_at, zdaid ORDER BY page_id, record_no) = 1
),
compared AS (
    SELECT coalesce(n.fetched_at, o.next_at) AS fetched_at, coalesce(n.zdaid, o.zdaid) AS zdaid,
           CASE WHEN o.zdaid IS NULL THEN 'added' WHEN n.zdaid IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           o.station AS old_station, n.station AS new_station,
           CASE WHEN change_kind = 'changed' THEN concat_ws(
               ',',
               CASE WHEN o.station IS DISTINCT FROM n.station THEN 'station' END,
               CASE WHEN o.zdaname IS DISTINCT FROM n.zdaname THEN 'zdaname' END,
               CASE WHEN o.zdatown IS DISTINCT FROM n.zdatown THEN 'zdatown' END,
               CASE WHEN o.zdatype IS DISTINCT FROM n.zdatype THEN 'zdatype' END
           ) END AS changed_fields
    FROM (FROM versions WHERE next_at IS NOT NULL) o
    FULL JOIN (FROM versions WHERE previous_at IS NOT NULL) n ON n.fetched_at = o.next_at AND n.zdaid = o.zdaid
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
