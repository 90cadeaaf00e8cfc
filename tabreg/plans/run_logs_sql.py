"""DuckDB reference queries for the jobs in `run_logs` that produce exact results."""

from tabreg.plans.shared_sql import for_each_column, error_metrics, finite

_LOG = f"""
    logged AS (SELECT DISTINCT *, {finite("actual, estimate")} AS valid FROM past_scores),
    valid_tests AS (FROM logged WHERE valid AND split = 'test'),
    metrics AS (
        SELECT run_id, model_name, split, count(y) AS n, count(*) - count(y) AS n_invalid,
               {error_metrics("y", "estimate")}
        FROM (SELECT *, IF(valid, actual, NULL) AS y FROM logged) GROUP BY ALL),
    tested AS (FROM metrics WHERE split = 'test' AND n > 0),
    linear AS (FROM tested WHERE model_name = 'linear'),
    forest AS (FROM tested WHERE model_name = 'forest'),
    tuned AS (FROM tested WHERE model_name = 'tuned')"""

_BOTH_SPLITS = """
    max($) FILTER (split = 'train') AS train_$, max($) FILTER (split = 'test') AS test_$"""

EVALUATE_SCORED_RUNS_SQL = f"WITH {_LOG} FROM metrics"

COMPARISON_TABLE_SQL = f"""
    WITH {_LOG}
    SELECT run_id, model_name, {for_each_column(_BOTH_SPLITS, "rmse, mae, r2")} FROM metrics GROUP BY ALL"""

PICK_BEST_MODEL_SQL = f"""
    WITH {_LOG}
    SELECT run_id, l.rmse AS linear_rmse, f.rmse AS forest_rmse,
           IF(l.rmse - f.rmse > 1e-9, 'forest', 'linear') AS best_model,
           abs(l.rmse - f.rmse) / nullif(l.rmse, 0) * 100 AS gap_pct,
           (l.rmse - f.rmse) / nullif(l.rmse, 0) * 100 AS signed_gap_pct
    FROM linear l JOIN forest f USING (run_id)"""

TUNING_GAIN_SQL = f"""
    WITH {_LOG}
    SELECT run_id, IF(t.n IS NULL, 'fallback', 'ok') AS status,
           f.rmse AS base_rmse, IF(t.n IS NULL, f.rmse, t.rmse) AS tuned_rmse,
           f.r2 AS base_r2, IF(t.n IS NULL, f.r2, t.r2) AS tuned_r2,
           CASE WHEN t.n IS NULL THEN 0 WHEN f.rmse > 1e-9 THEN (f.rmse - t.rmse) / f.rmse * 100
               END AS rmse_gain_pct,
           CASE WHEN t.n IS NULL THEN 0 WHEN abs(f.r2) > 1e-9 THEN (t.r2 - f.r2) / f.r2 * 100
               END AS r2_gain_pct
    FROM forest f LEFT JOIN tuned t USING (run_id)"""

LEADERBOARD_SQL = f"""
    WITH {_LOG},
    entries AS (
        SELECT *, 'ok' AS status FROM tested WHERE model_name IN ('linear', 'forest', 'tuned')
        UNION ALL
        SELECT * REPLACE ('tuned' AS model_name), 'fallback'
        FROM forest ANTI JOIN tuned USING (run_id))
    SELECT run_id, model_name, status, rmse AS test_rmse, mae AS test_mae, r2 AS test_r2,
           row_number() OVER (
               PARTITION BY run_id
               ORDER BY round(rmse, 9), list_position(['linear', 'forest', 'tuned'], model_name)
           )::INTEGER AS rank_no
    FROM entries"""

PREDICTED_VS_ACTUAL_GRID_SQL = f"""
    WITH {_LOG}
    SELECT *, n / sum(n) OVER (PARTITION BY model_name) AS share
    FROM (SELECT model_name,
                 {for_each_column("least(greatest(floor($ * 10), 0), 49)::INT AS $_cell", "actual, estimate")},
                 count(*) AS n
          FROM valid_tests GROUP BY ALL)"""

CALIBRATION_BY_DECILE_SQL = f"""
    WITH {_LOG},
    placed AS (
        SELECT *, count(*) OVER (PARTITION BY model_name) AS total,
               row_number() OVER (PARTITION BY model_name ORDER BY estimate, run_id, block_id) - 1
                   AS place
        FROM valid_tests)
    SELECT model_name, (10 * place // total + 1)::INTEGER AS decile, count(*) AS n,
           min(estimate) AS min_estimate, max(estimate) AS max_estimate,
           avg(estimate) AS mean_estimate, avg(actual) AS mean_actual,
           sqrt(avg((actual - estimate) ^ 2)) AS rmse
    FROM placed GROUP BY ALL"""

PAIRED_MODEL_ERRORS_SQL = f"""
    WITH {_LOG},
    pairs AS (
        SELECT run_id, abs(l.actual - l.estimate) - abs(f.actual - f.estimate) AS gain
        FROM valid_tests l JOIN valid_tests f USING (run_id, block_id)
        WHERE l.model_name = 'linear' AND f.model_name = 'forest')
    SELECT run_id, count(*) AS n_pairs, count(*) FILTER (gain > 1e-9) AS forest_wins,
           count(*) FILTER (gain < -1e-9) AS linear_wins,
           count(*) FILTER (abs(gain) <= 1e-9) AS n_ties,
           avg(gain) AS mean_lead, stddev_samp(gain) / sqrt(count(*)) AS std_error
    FROM pairs GROUP BY ALL"""
