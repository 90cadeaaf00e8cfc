"""Column helpers shared by all text operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    translate,
    xxhash64,
)

from tabreg.functions import sql_text
from tabreg.llm.spans import chunk_slices

# Bytes of text a task processes at once. Intermediate arrays use a few dozen times as much memory.
CHUNK_BYTES = 2 * 2**20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(sql_text.name(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of roughly `CHUNK_BYTES` each, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that maps a chunk of texts to one value per text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts):
                yield kernel(texts[chunk])

    return arrow_udf(apply_in_chunks, return_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def append_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append each field of a struct as a column."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a deterministic, non-null key for identifying and ordering documents.

    The text hash only disambiguates rows that share an id.
    """
    return F.struct(
        column(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("variant")
    )


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    how: str = "inner",
    mark_first: bool = False,
) -> tuple[DataFrame, str]:
    """Join each document to its row in `results`, whose `doc` column holds the join key.

    The row is appended as a struct column, whose name is also returned. `mark_first` adds an
    `is_first` field, which is true for exactly one row per document key.
    """
    key_col = unique_column_name(docs, "_doc")
    result_col = unique_column_name(docs, "_result")
    keyed_results = results.select(
        col("doc").alias(key_col), F.struct("*").alias(result_col)
    )
    keyed_docs = docs.withColumn(
        key_col, key.cast(keyed_results.schema[key_col].dataType)
    )
    joined = keyed_docs.join(keyed_results, key_col, how)
    if mark_first:
        is_first = row_number().over(Window.partitionBy(key_col).orderBy(key_col)) == 1
        joined = joined.withColumn(
            result_col, col(result_col).withField("is_first", is_first)
        )
    return joined.drop(key_col), result_col
