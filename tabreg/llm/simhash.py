"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from tabreg.llm.components import component_roots
from tabreg.llm.hamming import MAX_BUCKET_SIZE, link_close_fingerprints
from tabreg.llm.spans import flatten, concat_ranges, split_runs
from tabreg.llm.staging import stage
from tabreg.llm.texts import (
    document_key,
    join_document_results,
    make_text_udf,
    text_or_empty,
)
from tabreg.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a bigint, by strict bitwise majority of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined with spaces and hashed with XXH64. Repeated
    shingles count each time. A text with fewer than `shingle_words` words forms a single shingle,
    and a text with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `component_size` of each input row.

    Fingerprints within Hamming distance `max_distance` are linked into connected components, each
    identified by its smallest non-null id. Null, empty and blank texts have fingerprint 0, which
    is matched like any other. Identical fingerprints are deduplicated before the search.
    `max_bucket` bounds the work per bucket and doesn't change the result.
    """
    hashed_docs = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    clustered = _link_fingerprints(hashed_docs, max_distance, max_bucket)
    components = clustered.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("count").alias("component_size")
    )
    roots = clustered.select("fingerprint", "root")
    assignments = salted_join(roots, components, ["root"], col("fingerprint"))
    return salted_join(
        hashed_docs, assignments, ["fingerprint"], col("doc"), counts=clustered
    ).select(
        col("doc.id").alias(id_col), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls first. Exact duplicates are also removed.
    """
    hashed_docs = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    clustered = _link_fingerprints(hashed_docs, max_distance, MAX_BUCKET_SIZE)
    canonical_docs = clustered.groupBy("root").agg(F.min("first_doc").alias("doc"))
    joined, result_col = join_document_results(
        docs, document_key(id_col, text_col), canonical_docs, mark_first=True
    )
    return joined.filter(col(result_col)["is_first"]).drop(result_col)


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Materialize each row's `doc` key and `fingerprint` so the texts are hashed only once."""
    simhash = fingerprint(text_or_empty(text_col), shingle_words)
    return stage(
        docs.select(
            document_key(id_col, text_col).alias("doc"), simhash.alias("fingerprint")
        )
    )


def _link_fingerprints(
    hashed_docs: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its component `root`, first document and `count`."""
    distinct_fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc").alias("first_doc"),
            F.min("doc.id").alias("first_id"),
            count("*").alias("count"),
        )
    )
    edges = link_close_fingerprints(distinct_fingerprints, max_distance, max_bucket)
    roots = component_roots(edges).withColumnRenamed("node", "fingerprint")
    joined = distinct_fingerprints.join(roots, "fingerprint", "left")
    return stage(joined.withColumn("root", coalesce("root", "fingerprint")))


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_runs(pc.ascii_lower(texts))
    word_bytes, offsets = flatten(words.values)
    delimited = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    starts = offsets + np.arange(len(offsets))

    widths = np.minimum(words.counts(), shingle_words)
    n_shingles = np.where(widths > 0, words.counts() - widths + 1, 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        starts[first_words].tolist(),
        (starts[first_words + widths[doc_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(delimited[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Deriving bit counts from per-byte histograms is faster than counting all 64 bits directly.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority.ravel(), bitorder="little").view("<i8"))
