"""DuckDB reference queries for the jobs in `exploration` that produce exact results."""

from tabreg.plans.shared_sql import (
    BLOCKS,
    INPUTS,
    MEASURES,
    VARIABLES,
    described,
    draw,
    melted,
    names,
    pearson,
    utc,
)


def _histograms(table: str, columns: str) -> str:
    return f"""
    WITH cells AS (SELECT * FROM {melted(table, columns)} WHERE value IS NOT NULL),
    ranges AS (
        SELECT column_name, IF(min(value) = max(value), 0.5e0, 0) AS margin,
               min(value) - margin AS a, max(value) + margin AS b
        FROM cells GROUP BY column_name),
    counts AS (
        SELECT column_name, least(floor((value - a) / (b - a) * 50), 49) AS bin, count(*) AS n
        FROM cells JOIN ranges USING (column_name) GROUP BY ALL)
    SELECT column_name, bin::INTEGER AS bin, a + bin * (b - a) / 50 AS lo,
           a + (bin + 1) * (b - a) / 50 AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges)
    LEFT JOIN counts USING (column_name, bin)"""


def _label_correlations(table: str, columns: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_name)
                  ::INTEGER AS rank_no
    FROM (
        SELECT column_name, count(value) AS n, {pearson("value", "med_house_val")} AS correlation
        FROM {names(columns)}
        LEFT JOIN (FROM {melted(table, columns)} WHERE isfinite(value) AND isfinite(med_house_val))
            USING (column_name)
        GROUP BY ALL)"""


PREVIEW_BLOCKS_SQL = "SELECT * FROM block_groups ORDER BY block_id LIMIT 10"

DESCRIBE_COLUMNS_SQL = described("block_groups", MEASURES)

DESCRIBE_BY_COUNTY_SQL = f"""
    SELECT county_id, column_name, count(value) AS n, avg(value) AS mean,
           stddev_samp(value) AS stddev, min(value) AS min_value, median(value) AS median_value,
           max(value) AS max_value
    FROM {melted("block_groups", MEASURES)} GROUP BY ALL"""

COLUMN_HISTOGRAMS_SQL = _histograms("block_groups", MEASURES)

CORRELATION_MATRIX_SQL = f"""
    WITH cells AS (SELECT * FROM {melted("block_groups", MEASURES)} WHERE value IS NOT NULL),
    measured AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
               {pearson("a.value", "b.value")} AS correlation
        FROM cells a JOIN cells b USING (block_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
    FROM (SELECT column_a, unnest((SELECT list(column_name) FROM {names(MEASURES)})) AS column_b
          FROM {names(MEASURES, "column_a")})
    LEFT JOIN measured USING (column_a, column_b)"""

TARGET_CORRELATIONS_SQL = f"WITH {BLOCKS} {_label_correlations('blocks', VARIABLES)}"

TARGET_RANK_CORRELATIONS_SQL = f"""
    WITH ranked AS (
        SELECT column_name,
               rank() OVER (PARTITION BY column_name ORDER BY value)
                   + count(*) OVER (PARTITION BY column_name, value) / 2 AS own,
               rank() OVER (PARTITION BY column_name ORDER BY med_house_val)
                   + count(*) OVER (PARTITION BY column_name, med_house_val) / 2 AS target
        FROM {melted("block_groups", INPUTS)} WHERE isfinite(value) AND isfinite(med_house_val))
    SELECT column_name, count(own) AS n, {pearson("own", "target")} AS correlation
    FROM {names(INPUTS)} LEFT JOIN ranked USING (column_name) GROUP BY ALL"""

WIDE_VECTOR_CORRELATIONS_SQL = f"""
    WITH cells AS (
        FROM (SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS place,
                     unnest(embedding)::DOUBLE AS value FROM embeddings)
        WHERE isfinite(value)),
    pairs AS (
        SELECT unnest(range(index_b)) AS index_a, index_b
        FROM (SELECT unnest(range(max(len(embedding)))) AS index_b FROM embeddings)),
    measured AS (
        SELECT a.place AS index_a, b.place AS index_b, count(*) AS n,
               {pearson("a.value", "b.value")} AS correlation
        FROM cells a JOIN cells b ON a.vec_id = b.vec_id AND a.place < b.place GROUP BY ALL)
    SELECT index_a::INTEGER AS index_a, index_b::INTEGER AS index_b, coalesce(n, 0) AS n,
           correlation
    FROM pairs LEFT JOIN measured USING (index_a, index_b)"""

EXPLORATION_REPORT_SQL = f"""
    WITH {BLOCKS},
    tenth AS (FROM blocks WHERE usable AND split = 'train' AND {draw("sample")} < 0.1),
    twentieth AS (FROM blocks WHERE {draw("sample")} < 0.05)
    SELECT 'histogram' AS panel, bin AS ordinal, column_name, n, lo AS stat
    FROM ({_histograms("tenth", "med_house_val")})
    UNION ALL
    SELECT 'correlation', rank_no - 1, column_name, n, correlation
    FROM ({_label_correlations("twentieth", MEASURES)})"""

TRAIN_TEST_BALANCE_SQL = f"""
    WITH {BLOCKS},
    cells AS (
        SELECT column_name, IF(split = 'train', value, NULL) AS train,
               IF(split = 'test', value, NULL) AS test, value
        FROM {melted("blocks", VARIABLES)} WHERE usable),
    gaps AS (
        SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0)
                  - count(test) OVER up_to / nullif(count(test) OVER whole, 0) AS gap
        FROM cells
        WINDOW whole AS (PARTITION BY column_name),
               up_to AS (PARTITION BY column_name ORDER BY value))
    SELECT column_name, count(train) AS n_train, count(test) AS n_test, avg(train) AS train_mean,
           avg(test) AS test_mean, max(abs(gap)) AS max_gap
    FROM {names(VARIABLES)} LEFT JOIN gaps USING (column_name) GROUP BY ALL"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
    WITH feed AS (SELECT DISTINCT * FROM block_feed WHERE surveyed_at IS NOT NULL),
    baseline AS (FROM {melted("block_groups", INPUTS)} WHERE value IS NOT NULL),
    cuts AS (
        SELECT column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT column_name, list(value ORDER BY value) AS sorted FROM baseline GROUP BY ALL)),
    cells AS (
        SELECT 'baseline' AS period, column_name, value FROM baseline
        UNION ALL
        SELECT strftime({utc("surveyed_at")}, '%Y-%m'), column_name, value
        FROM {melted("feed", INPUTS)} WHERE value IS NOT NULL),
    shares AS (
        SELECT period, column_name, bin, count(*) AS n, avg(value) AS mean,
               (count(*) FILTER (own_bin = bin) + 0.5e0) / (count(*) + 5) AS share
        FROM (SELECT *, unnest(range(10)) AS bin
              FROM (SELECT cells.*, len([cut FOR cut IN cuts IF cut < value]) AS own_bin
                    FROM cells LEFT JOIN cuts USING (column_name)))
        GROUP BY ALL)
    SELECT p.period AS survey_month, p.column_name, max(p.n) AS n, max(p.mean) AS mean,
           sum((p.share - q.share) * ln(p.share / q.share)) AS psi
    FROM shares p LEFT JOIN (FROM shares WHERE period = 'baseline') q USING (column_name, bin)
    WHERE p.period != 'baseline' GROUP BY ALL"""
