"""Count the terms in a corpus, and sum per-term weights for each document.

A few terms make up most of any text. In a shuffle join, they would account for most of the rows and
all of the hot keys. The most frequent terms, up to a size limit, are therefore joined map-side, and
only the long tail is shuffled. The cutoff does not affect the sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from tabreg.llm.texts import text_chunks

MAX_FREQUENT_BYTES = 16 * 2**20

# A task merges and flushes its buffered chunk counts once they exceed this size.
_MAX_BUFFER_BYTES = 32 * 2**20

# Up to this size per partition, rare terms use a shuffled hash join to avoid sorting occurrences.
_MAX_HASHED_BYTES = 16 * 2**20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Terms:
    """The terms in a chunk of texts: occurrence i is `different[which[i]]` in text `owners[i]`."""

    different: pa.Array
    which: np.ndarray
    owners: np.ndarray


TermExtractor = Callable[[pa.Array], Terms]


def count_terms(
    docs: DataFrame, text: Column, extract_terms: TermExtractor
) -> DataFrame:
    """Return each `term` in the corpus, as bytes, with its `count`. Pre-aggregates map-side."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by("term", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).select(["term", "count_sum"])
        return totals.rename_columns(["term", "count"]).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                terms = extract_terms(batch["text"][chunk])
                counts = np.bincount(terms.which, minlength=len(terms.different))
                distinct_terms = terms.different.cast(pa.binary())
                buffer.append(
                    pa.record_batch({"term": distinct_terms, "count": counts})
                )
                if (
                    sum(chunk_counts.nbytes for chunk_counts in buffer)
                    > _MAX_BUFFER_BYTES
                ):
                    yield from merge_counts(buffer)
                    buffer = []
        yield from merge_counts(buffer) if buffer else ()

    partial_counts = docs.select(text.alias("text")).mapInArrow(
        count_partition, "term binary, count bigint"
    )
    # Repartition first so Spark doesn't repeat the map-side aggregation each task has just done.
    return (
        partial_counts.repartition("term")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )


def sum_weights(
    texts: DataFrame,
    extract_terms: TermExtractor,
    term_weights: DataFrame,
    weight_cols: Sequence[str],
    frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """For each `doc` in `texts`, sum each weight column over all terms in its `text`.

    `term_weights` is a materialized table with one row per `term`, its `count` and its weights.
    Missing terms contribute zero. At most `frequent_bytes` of it are joined map-side.
    """
    frequent, rare = _split_by_frequency(term_weights, weight_cols, frequent_bytes)

    def join_frequent(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                terms = extract_terms(batch["text"][chunk])
                yield from _join_frequent(
                    batch["doc"][chunk], terms, frequent, weight_cols
                )

    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, term binary, frequency bigint, subtotals array<double>"
    # Subtotal rows have no term, so a synthetic join key spreads them across partitions.
    synthetic_key = xxhash64("doc").cast("string").cast("binary")
    joined = (
        texts.select("doc", "text")
        .mapInArrow(join_frequent, schema)
        .withColumn("term", coalesce("term", synthetic_key))
        .join(rare, "term", "left")
    )
    frequency = col("frequency")
    subtotals = col("subtotals")
    sums = (
        F.sum(coalesce(subtotals[i], frequency * col(w)))
        for i, w in enumerate(weight_cols)
    )
    # A duplicated document is summed once per copy, so divide by the number of copies.
    doc_sums = (
        (total / count(subtotals)).alias(name) for total, name in zip(sums, weight_cols)
    )
    return joined.groupBy("doc").agg(*doc_sums)


def frequent_term_filter(
    term_weights: DataFrame, n_weights: int, max_bytes: int
) -> tuple[Column, int]:
    """Return a filter for the top frequency buckets within `max_bytes`, and the size of all terms."""
    bucket = floor(4 * log2("count")).alias("band")
    size = F.sum(octet_length("term") + 8 * (n_weights + 1))
    selected_buckets, total_bytes = [], 0
    for bucket_id, bucket_bytes in sorted(
        term_weights.groupBy(bucket).agg(size).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes <= max_bytes:
            selected_buckets.append(bucket_id)
    return bucket.isin(selected_buckets), total_bytes


def _split_by_frequency(
    term_weights: DataFrame, weight_cols: Sequence[str], max_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Collect the most frequent terms, up to `max_bytes`, and return the rest as a DataFrame."""
    is_frequent, total_bytes = frequent_term_filter(
        term_weights, len(weight_cols), max_bytes
    )
    columns = "term", *(col(name).cast("double") for name in weight_cols)
    frequent = (
        term_weights.filter(is_frequent).select(*columns).toArrow().combine_chunks()
    )
    rare = term_weights.filter(~is_frequent).select(*columns)
    partition_bytes = total_bytes / int(
        term_weights.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return frequent, rare.hint(
        "shuffle_hash" if partition_bytes <= _MAX_HASHED_BYTES else "merge"
    )


def _find_term_indices(distinct_terms: pa.Array, vocab: pa.ChunkedArray) -> np.ndarray:
    """Return each term's index in `vocab`, or -1. Builds the hash table on the smaller side."""
    if len(vocab) <= len(distinct_terms):
        return pc.index_in(distinct_terms, vocab).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_terms) + 1, -1)
    indices[pc.index_in(vocab, distinct_terms).fill_null(-1).to_numpy()] = np.arange(
        len(vocab)
    )
    return indices[:-1]


def _join_frequent(
    docs: pa.Array, terms: Terms, frequent: pa.Table, weight_cols: Sequence[str]
) -> Batches:
    """Yield frequent-term subtotals per document, then a row per (document, rare term) pair."""
    distinct_terms = terms.different.cast(pa.binary())
    pairs, frequency = np.unique(terms.owners << 32 | terms.which, return_counts=True)
    doc_indices = pairs >> 32
    term_indices = pairs & 0xFFFFFFFF
    lookup_indices = _find_term_indices(distinct_terms, frequent["term"])
    rare = np.flatnonzero((lookup_indices < 0)[term_indices])

    subtotals = np.zeros((len(docs), len(weight_cols)))
    for i, name in enumerate(weight_cols):
        weight = np.append(frequent[name].to_numpy(), 0.0)[lookup_indices][term_indices]
        subtotals[:, i] = np.bincount(doc_indices, weight * frequency, len(docs))
    subtotal_lists = pa.ListArray.from_arrays(
        np.arange(len(docs) + 1) * len(weight_cols), subtotals.ravel()
    )

    names = ["doc", "term", "frequency", "subtotals"]
    placeholder_cols = pa.nulls(len(docs), pa.binary()), np.zeros(len(docs), np.int64)
    yield pa.record_batch([docs, *placeholder_cols, subtotal_lists], names)
    rare_cols = (
        docs.take(doc_indices[rare]),
        distinct_terms.take(term_indices[rare]),
        frequency[rare],
    )
    yield pa.record_batch(
        [*rare_cols, pa.nulls(len(rare_cols[0]), subtotal_lists.type)], names
    )
