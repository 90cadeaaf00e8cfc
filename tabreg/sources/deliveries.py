"""Line-by-line validation of untrusted CSV files.

The input is a table of `file_id`, `line_no` and `line_text`, where each file's lowest-numbered line
is its header. Each header is parsed once and joined back to its lines, so a file of any size can
be processed in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from tabreg.functions import csv_text
from tabreg.runtime import map_concurrently, broadcast_if_small, write_through

HEADER = "header"
SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"
LINE_KEY = ("file_id", "line_no")


def _header_names() -> Column:
    return transform(csv_text.split_fields(col("header")), csv_text.field_value)


def _with_headers(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Add each line's `text`, its file's `header` and the given columns derived from the header."""
    lines = lines.withColumn("text", csv_text.strip_carriage_return(col("line_text")))
    headers = (
        lines.groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("text", "line_no").alias("header"),
        )
        .withColumns(header_exprs)
    )
    is_data = expr("text != '' AND text != header")
    return lines.join(broadcast_if_small(headers), "file_id").withColumn(
        "is_data", is_data
    )


def classify_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Classify each line in a `verdict` column: 'header', 'skipped', 'accepted' or 'rejected'.

    `columns` maps header names to output columns. A header is valid if it has exactly these
    names, in any order. Empty lines and repeated headers are skipped. A line is accepted if
    its header is valid and it has one empty or numeric field per column.
    """
    names = _header_names()
    expected = lit(list(columns))
    is_valid = csv_text.has_balanced_quotes(col("header")) & (
        sort_array(names) == sort_array(expected)
    )
    positions = transform(
        expected, lambda name: array_position(names, name).cast("int")
    )
    is_numeric = csv_text.is_numeric_line(col("text"), len(columns))
    verdict = (
        when(col("line_no") == col("header_no"), HEADER)
        .when(~col("is_data"), SKIPPED)
        .when(col("header_valid") & is_numeric, ACCEPTED)
        .otherwise(REJECTED)
    )
    return _with_headers(lines, header_valid=is_valid, places=positions).select(
        *LINE_KEY, "line_text", "header_valid", "places", verdict.alias("verdict")
    )


def accepted_rows(classified: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse accepted lines into typed rows, keyed by file and line.

    `columns` must be the mapping that was passed to `classify_lines`.
    """
    text = csv_text.strip_carriage_return(col("line_text"))
    values = [
        csv_text.to_number(expr(f"element_at(fields, places[{index}])")).alias(name)
        for index, name in enumerate(columns.values())
    ]
    accepted = classified.filter(col("verdict") == ACCEPTED)
    return accepted.withColumn("fields", csv_text.split_numeric_fields(text)).select(
        *LINE_KEY, *values
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, each with its rejection `reason`."""
    text = csv_text.strip_carriage_return(col("line_text"))
    reason = (
        when(~col("header_valid"), "invalid header")
        .when(~csv_text.has_balanced_quotes(text), "unclosed quote")
        .when(
            size(csv_text.split_fields(text)) != size("places"),
            "wrong number of fields",
        )
        .otherwise("not a number")
    )
    rejected = classified.filter(col("verdict") == REJECTED)
    return rejected.select(*LINE_KEY, "line_text", reason.alias("reason"))


def count_verdicts_per_file(classified: DataFrame) -> DataFrame:
    """Return each file's header validity and its accepted, rejected and skipped line counts."""
    return classified.groupBy("file_id", "header_valid").agg(
        *(
            count_if(col("verdict") == v).alias(f"n_{v}")
            for v in (ACCEPTED, REJECTED, SKIPPED)
        )
    )


def ingest_lines(
    lines: DataFrame, columns: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Overwrite the `rows` and `quarantine` tables in `output_dir` and return the stored `rows`."""
    classified = classify_lines(lines, columns)
    tables = {
        "rows": accepted_rows(classified, columns),
        "quarantine": rejected_lines(classified),
    }
    rows, _ = map_concurrently(
        lines.sparkSession,
        lambda name: write_through(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    return rows


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its data lines.

    Lines with an unclosed quote are ignored. Missing trailing fields are treated as empty.
    """
    text, value = col("text"), col("value")
    is_parsable = col("is_data") & csv_text.has_balanced_quotes(text)
    inferred_type = (
        when(expr("n_values = 0 OR n_not_numeric > 0"), "string")
        .when(expr("n_integers = n_values"), "integer")
        .otherwise("double")
    )
    # Keep ignored lines with null values so that header-only files are still reported.
    return (
        _with_headers(lines, names=_header_names())
        .withColumn("fields", when(is_parsable, csv_text.split_fields(text)))
        .select("file_id", "fields", posexplode("names").alias("place", "column_name"))
        .withColumn("value", csv_text.field_value(get("fields", col("place"))))
        .groupBy("file_id", (col("place") + 1).alias("ordinal"), "column_name")
        .agg(
            count_if(value != "").alias("n_values"),
            (count("fields") - count_if(value != "")).alias("n_empty"),
            count_if((value != "") & ~csv_text.is_number(value)).alias("n_not_numeric"),
            count_if(csv_text.is_integer(value)).alias("n_integers"),
        )
        .select(
            "file_id",
            "ordinal",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_empty",
            "n_not_numeric",
        )
    )
