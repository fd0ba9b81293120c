"""DuckDB reference queries for the reports that can be expressed in SQL. Used only by tests to verify results."""

QUALITY_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest([{'start': i, 'run': words[i:i + 4]} FOR i IN range(1, len(words) - 3)], max_depth := 2)
    FROM texts
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1), range(5) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 30 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
        AND 2 * len(regexp_extract_all(body, '[^\x20\x09-\x0D\p{L}\p{M}]')) <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (row_no)
"""

CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_no, is_item, id, size,
        unnest([{'start': i, 'run': words[i:i + size - 1]} FOR i IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS covered, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS word
        FROM windows AS doc JOIN windows AS item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""
