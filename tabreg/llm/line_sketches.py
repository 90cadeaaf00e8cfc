"""Compact line sketches that replace the full text in the similarity join.

A sketch is a struct of the line's `size` (distinct word count), its `prefix` of tokens in ascending
order, and its `parity` bitmap. A token is a word's frequency class followed by 27 bits of its hash.
Each word flips one of 64 parity bits, so the Hamming distance between two bitmaps is a lower bound
on the number of differing words. Long lines also have a `half_parity` bitmap over a fixed half of
the hash space, which extends the filter to 128 bits.

Words are counted across the corpus, once per line, in a fixed number of hash slots. A word's
frequency class is the integer log2 of its slot's count. The lookup table used by tasks therefore
has a fixed size, and a word's class gives an upper bound on the number of lines that contain it.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    ltrim,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabreg.llm.staging import settings, stage

# The remaining five bits of a token hold its frequency class as a signed integer.
_HASH_BITS = 27
_RAREST_CLASS, _COMMONEST_CLASS = -16, 15

# Up to this size, 64 parity bits are enough to filter out nearly all unrelated pairs.
_SHORT_LINE_WORDS = 64

# Whitespace characters, other than space, that can occur within a line.
_RARE_WHITESPACE = "\t\v\f\r"

# The slot count is small enough to fit in the aggregation's fast hash map. Each task shuffles
# nearly every slot regardless of its input size, so use large input partitions.
_SLOT_BITS = 20
_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_SLOT_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}

# The lookup table is a subquery because a literal would be printed in every plan. Spark disallows
# subqueries in lambdas since they can't reference lambda variables, but this one doesn't need to.
_SUBQUERY_IN_LAMBDA_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}

_NON_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}


def min_token_for_count(count: int) -> int:
    """Return the smallest possible token for a word that appears in at least `count` lines."""
    return min(_RAREST_CLASS + count.bit_length() - 1, _COMMONEST_CLASS) << _HASH_BITS


def has_words(line: Column) -> Column:
    """Return whether a line contains any non-whitespace, scanning only up to its first word."""
    return ltrim(line, lit(" " + _RARE_WHITESPACE)) != ""


def split_on_whitespace(line: Column) -> Column:
    """Split a line into words. The result may include empty strings.

    Regex splitting is much slower, so it is only used for the few lines that need it.
    """
    needs_regex = reduce(or_, map(line.contains, _RARE_WHITESPACE))
    return when(needs_regex, split(line, f"[ {_RARE_WHITESPACE}]")).otherwise(
        split(line, " ")
    )


def hash_words(lines: DataFrame) -> DataFrame:
    """Replace each line's `text` with `hashes`, one 32-bit hash per distinct word.

    Words are deduplicated by 64-bit hash, which is several times faster than comparing their bytes.
    """
    hashes = transform(split_on_whitespace(col("text")), lambda word: xxhash64(word))
    distinct_hashes = array_remove(array_distinct(hashes), xxhash64(lit("")))
    with settings(lines.sparkSession, _NON_ANSI_CONF):
        return lines.withColumn("hashes", distinct_hashes.cast("array<int>")).drop(
            "text"
        )


def sketch_lines(
    lines: DataFrame, prefix_length: Callable[[Column], Column]
) -> DataFrame:
    """Replace each line's `hashes` with its `sketch`. Scans `lines` twice, first to count words."""
    freq_classes = _build_frequency_classes(lines).scalar()

    def to_token(word_hash: Column) -> Column:
        class_bits = shiftleft(freq_classes[_slot(word_hash)], _HASH_BITS)
        # Tokens are never null. Marking them non-nullable lets Spark sort them without boxing.
        return coalesce(
            class_bits.bitwiseOR(shiftrightunsigned(word_hash, 32 - _HASH_BITS)), lit(0)
        )

    def compute_parity(merge_expr: str) -> Column:
        return expr(f"aggregate(hashes, 0L, (bits, hashed) -> {merge_expr})")

    flip_expr = "bits ^ shiftleft(1L, hashed)"
    half_parity = compute_parity(f"IF(hashed < 0, {flip_expr}, bits)")
    size = F.size("hashes")
    sketch = struct(
        size.alias("size"),
        F.slice(
            sort_array(transform("hashes", to_token)), 1, prefix_length(size)
        ).alias("prefix"),
        compute_parity(flip_expr).alias("parity"),
        when(size > _SHORT_LINE_WORDS, half_parity).alias("half_parity"),
    )
    with settings(lines.sparkSession, _SUBQUERY_IN_LAMBDA_CONF):
        return lines.withColumn("sketch", sketch).drop("hashes")


def _slot(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 32 - _SLOT_BITS)


def _build_frequency_classes(lines: DataFrame) -> DataFrame:
    """Stage a single-row lookup table: an array of one-byte frequency classes indexed by slot."""
    spark = lines.sparkSession
    words = lines.select(explode("hashes").alias("hashed"))
    slot_counts = words.groupBy(_slot(col("hashed")).alias("slot")).count()
    slots = spark.range(2**_SLOT_BITS).selectExpr("int(id) AS slot")
    entries = slots.join(slot_counts.hint("shuffle_hash"), "slot", "left").selectExpr(
        "slot * 64 + coalesce(length(bin(count)) - 1, 0) AS entry"
    )

    def decode_class(entry: Column) -> Column:
        return least(entry % 64 + _RAREST_CLASS, lit(_COMMONEST_CLASS)).cast("tinyint")

    freq_classes = transform(sort_array(collect_list("entry")), decode_class)
    with settings(spark, _AGGREGATION_CONF):
        return stage(entries.agg(freq_classes.alias("classes")))
