"""DuckDB SQL fragments shared by the `_sql` modules. They favor readability over performance.

Uppercase constants without the `_SQL` suffix are common table expressions or column lists.
"""

INPUTS = "med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude"
DERIVED = "rooms_per_hh, bedrooms_ratio, pop_per_hh, dist_center, pop_density"
MEASURES = f"{INPUTS}, med_house_val"
FEATURES = f"{INPUTS}, {DERIVED}"
VARIABLES = f"{FEATURES}, med_house_val"


def for_each_column(template: str, columns: str, separator: str = ", ") -> str:
    """Render the template for each column, replacing `$` with its name, and join the results."""
    return separator.join(template.replace("$", name) for name in columns.split(", "))


def finite(columns: str) -> str:
    """Build a predicate that checks all columns are finite and never evaluates to null."""
    return f"coalesce({for_each_column('isfinite($)', columns, ' AND ')}, false)"


def draw(salt: str, key: str = "block_id") -> str:
    """Build an expression that hashes the salted key to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || left(md5('{salt}:42:' || {key}), 8))::BIGINT / 4294967296e0)"


def rounded(expr: str, operands: str, digits: int) -> str:
    """Build an expression that rounds the shortest decimal representation of `expr` half up.

    Evaluates to null unless all operands and the result are finite.
    """
    return f"""CASE
        WHEN NOT {finite(operands)} OR NOT isfinite({expr}) THEN NULL
        WHEN abs({expr}) >= 1e16 THEN {expr}
        ELSE round(({expr})::VARCHAR::DECIMAL(38, 21), {digits})::VARCHAR::DOUBLE END"""


def quotient(numerator: str, denominator: str, digits: int) -> str:
    """Build an expression for the rounded ratio of two columns."""
    return rounded(
        f"{numerator} / nullif({denominator}, 0)", f"{numerator}, {denominator}", digits
    )


def melted(table: str, columns: str) -> str:
    """Build a subquery that unpivots columns to `column_name` and `value` (null if not finite)."""
    template = (
        f"SELECT *, '$' AS column_name, IF(isfinite($), $, NULL) AS value FROM {table}"
    )
    return f"({for_each_column(template, columns, ' UNION ALL ')})"


def names(columns: str, alias: str = "column_name") -> str:
    """Build a subquery with one row per column name."""
    literals = for_each_column("'$'", columns)
    return f"(SELECT unnest([{literals}]) AS {alias})"


def described(table: str, columns: str) -> str:
    """Build a query for each column's count, missing count, mean, stddev, min and max."""
    return f"""
        SELECT n.column_name, count(value) AS n, count(m.column_name) - count(value) AS n_missing,
               avg(value) AS mean, stddev_samp(value) AS stddev,
               min(value) AS min_value, max(value) AS max_value
        FROM {names(columns)} n LEFT JOIN {melted(table, columns)} m USING (column_name)
        GROUP BY ALL"""


def pearson(a: str, b: str) -> str:
    """Build a Pearson correlation aggregate that is null if either column is constant."""
    return f"IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)"


def error_metrics(label: str, prediction: str) -> str:
    """Build the `rmse`, `mae` and `r2` aggregate expressions."""
    mse = f"avg(({label} - {prediction}) ^ 2)"
    return f"""sqrt({mse}) AS rmse, avg(abs({label} - {prediction})) AS mae,
        IF(min({label}) < max({label}), 1 - {mse} / var_pop({label}), NULL) AS r2"""


def utc(timestamp: str) -> str:
    """Build an expression that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({timestamp}))"


def with_derived_features(source: str) -> str:
    """Build a query that appends the derived features and the `scorable` and `usable` flags."""
    distance = "sqrt((latitude - 36.7e0) ^ 2 + (longitude + 119.4e0) ^ 2)"
    return f"""
        SELECT *, {finite(FEATURES)} AS scorable, {finite(VARIABLES)} AS usable
        FROM (
            SELECT *,
                {quotient("ave_rooms", "ave_bedrms", 2)} AS rooms_per_hh,
                {quotient("ave_bedrms", "ave_rooms", 4)} AS bedrooms_ratio,
                {quotient("population", "ave_occup", 2)} AS pop_per_hh,
                {rounded(distance, "latitude, longitude", 4)} AS dist_center,
                {quotient("population", "ave_occup", 2)} AS pop_density
            FROM {source})"""


def forest_scoring_ctes(table: str, key: str) -> str:
    """Build the CTEs `votes` (per-tree predictions) and `scored` (`table` plus `prediction`)."""
    value = (
        "CASE at_node.feature "
        + for_each_column("WHEN '$' THEN r.$", FEATURES, " ")
        + " END"
    )
    return f"""
    walk AS (
        SELECT r.{key} AS row_key, root.tree_id, root.node_no, root.feature, root.threshold,
               root.node_value
        FROM {table} r JOIN saved_forest root ON r.scorable AND root.node_no = 1
        UNION ALL
        SELECT row_key, child.tree_id, child.node_no, child.feature, child.threshold,
               child.node_value
        FROM (
            SELECT row_key, tree_id,
                   2 * node_no::HUGEINT + ({value} > threshold)::INTEGER AS next_no
            FROM walk at_node JOIN {table} r ON r.{key} = row_key
            WHERE isfinite(threshold)) moved
        JOIN saved_forest child ON child.tree_id = moved.tree_id AND child.node_no = next_no),
    votes AS (
        SELECT row_key, tree_id, arg_max(node_value, node_no) AS vote FROM walk GROUP BY ALL),
    scored AS (
        SELECT r.*, prediction
        FROM {table} r
        LEFT JOIN (SELECT row_key, avg(vote) AS prediction FROM votes GROUP BY ALL)
            ON row_key = r.{key})"""


BLOCKS = f"""
    blocks AS MATERIALIZED (
        SELECT *, IF({draw("split")} < 0.8, 'train', 'test') AS split
        FROM ({with_derived_features("block_groups")}))"""

READINGS = f"readings AS MATERIALIZED ({with_derived_features('(SELECT DISTINCT * FROM block_feed)')})"

SCORED_BLOCKS = f"{BLOCKS}, {forest_scoring_ctes('blocks', 'block_id')}"

SCORED_READINGS = f"{READINGS}, {forest_scoring_ctes('readings', 'record_id')}"
