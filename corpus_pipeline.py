"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory.
All but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tabreg.llm import line_dedup, quality, queries, simhash
from tabreg.llm.staging import stage
from tabreg.llm.texts import column
from tabreg.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The line model is fitted on the labelled documents in `sf_dir`. Duplicate rows are kept or
    dropped together.
    """
    return quality.drop_low_quality(docs, queries.line_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    `n_chars` is recomputed when lines are removed. Null and blank texts have no lines and are kept.
    """
    metadata = struct(*map(column, docs.drop("text").columns)).alias("others")
    deduped = line_dedup.dedup_lines(docs.select("doc_id", "text", metadata))
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        new_length = when(col("n_removed") > 0, length("text"))
        columns["n_chars"] = new_length.otherwise(columns["n_chars"])
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_lines")
    return remaining.select(*(value.alias(name) for name, value in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of at most 2,048 tokens."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
