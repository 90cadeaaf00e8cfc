"""DuckDB reference queries for the jobs in `exchange` that have exact results."""

from tabreg.housing import CSV_COLUMNS
from tabreg.plans.shared_sql import INPUTS, SCORED_READINGS, for_each_column, utc

_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf'"

_TYPED_FIELDS = ", ".join(
    f"nullif(fields[list_position(header_fields, '{header}')], '')::DOUBLE AS {column}"
    for header, column in CSV_COLUMNS.items()
)

CLASSIFIED_LINES = rf"""
    texts AS (SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS text FROM csv_lines),
    lines AS (
        SELECT *, len(regexp_extract_all(text, '"')) % 2 = 0 AS closed,
               [IF(field LIKE '"%"', trim(replace(field[2:-2], '""', '"'), ' '), field)
                FOR field IN [trim(raw, ' ') FOR raw IN
                              regexp_extract_all(text || ',', '((?:[^,"]|"[^"]*")*),', 1)]
               ] AS fields
        FROM texts),
    headers AS (
        SELECT file_id, line_no AS header_no, text AS header, fields AS header_fields,
               closed AND list_sort(fields) = {sorted(CSV_COLUMNS)} AS header_valid
        FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
    judged AS MATERIALIZED (
        SELECT *, CASE
            WHEN line_no = header_no THEN 'header'
            WHEN text IN ('', header) THEN 'skipped'
            WHEN header_valid AND closed AND len(fields) = 9
                 AND list_bool_and([f = '' OR regexp_full_match(f, {_NUMBER}) FOR f IN fields])
                THEN 'accepted'
            ELSE 'rejected' END AS verdict
        FROM lines JOIN headers USING (file_id))"""

INGEST_CSV_FILES_SQL = f"""
    WITH {CLASSIFIED_LINES}
    SELECT file_id, line_no, {_TYPED_FIELDS} FROM judged WHERE verdict = 'accepted'"""

INFER_CSV_SCHEMA_SQL = f"""
    WITH {CLASSIFIED_LINES},
    header_columns AS (
        SELECT file_id, generate_subscripts(header_fields, 1)::INTEGER AS ordinal,
               unnest(header_fields) AS column_name
        FROM headers),
    cells AS (
        SELECT header_columns.*, IF(closed, coalesce(fields[ordinal], ''), NULL) AS value
        FROM header_columns
        LEFT JOIN (FROM judged WHERE verdict IN ('accepted', 'rejected')) USING (file_id)),
    counts AS (
        SELECT file_id, ordinal, column_name,
               count(*) FILTER (value != '') AS n_values, count(*) FILTER (value = '') AS n_empty,
               count(*) FILTER (value != '' AND NOT regexp_full_match(value, {_NUMBER}))
                   AS n_not_numeric,
               bool_and(regexp_full_match(value, '([+-]?[0-9]+)?')) AS whole
        FROM cells GROUP BY ALL)
    SELECT file_id, ordinal, column_name,
           CASE WHEN n_values = 0 OR n_not_numeric > 0 THEN 'string' WHEN whole THEN 'integer'
               ELSE 'double' END AS inferred_type,
           n_values, n_empty, n_not_numeric
    FROM counts"""

EXPORT_SCORED_CSV_SQL = f"""
    WITH RECURSIVE {SCORED_READINGS}
    SELECT record_id, block_id, strftime({utc("received_at")}, '%Y-%m') AS received_month,
           {utc("received_at")} AS received_at, prediction, nullif(remark, '') AS remark
    FROM scored"""

MERGE_FEED_INTO_BLOCKS_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT ON (block_id) * FROM block_feed
        ORDER BY surveyed_at DESC NULLS LAST, record_id DESC),
    labels AS (
        SELECT DISTINCT ON (block_id) * FROM block_feed WHERE isfinite(med_house_val)
        ORDER BY surveyed_at DESC NULLS LAST, record_id DESC)
    SELECT block_id, {for_each_column("IF(f.record_id IS NULL, s.$, f.$) AS $", f"county_id, {INPUTS}")},
           coalesce(labels.med_house_val, s.med_house_val) AS med_house_val, f.record_id,
           CASE WHEN s.block_id IS NULL THEN 'inserted' WHEN f.record_id IS NULL THEN 'kept'
               ELSE 'updated' END AS outcome
    FROM block_groups s FULL JOIN latest f USING (block_id) LEFT JOIN labels USING (block_id)"""
