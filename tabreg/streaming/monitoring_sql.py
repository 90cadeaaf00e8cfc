"""DuckDB SQL for the expected results of the error monitor and column profile in `monitoring`."""

from tabreg.plans.shared_sql import MEASURES, READINGS, SCORED_READINGS, described, utc

DAILY_ERROR_SQL = f"""
    WITH RECURSIVE {SCORED_READINGS},
    errors AS (
        SELECT {utc("surveyed_at")}::DATE AS survey_day,
               IF({utc("received_at")} > {utc("surveyed_at")} + INTERVAL 168 HOUR,
                  NULL, prediction - med_house_val) AS error
        FROM scored WHERE usable AND prediction IS NOT NULL AND surveyed_at IS NOT NULL)
    SELECT survey_day, count(error) AS n, count(*) - count(error) AS n_late, avg(error) AS bias,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM errors GROUP BY ALL"""

COLUMN_PROFILE_SQL = f"WITH {READINGS} {described('readings', MEASURES)}"
