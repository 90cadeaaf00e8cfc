"""Exact text deduplication that is safe from hash collisions and runs no Python on executors.

Texts are split into fixed-size blocks, and the distinct blocks are sorted and assigned IDs. Each
text becomes a shorter sequence of IDs, whose adjacent pairs are dictionary-encoded the same way
until one ID remains. Two texts end with the same ID and depth if and only if they are equal.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tabreg.llm.staging import stage
from tabreg.llm.texts import column, document_key, join_document_results, text_or_empty
from tabreg.operators.skew import salted_join

BLOCK_BYTES = 1024

# Sentinel paired with the last ID of an odd-length sequence.
_NO_ID = -1


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]+", "")


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group texts that are equal ignoring whitespace, and mark one row per group to keep.

    Adds the group's `identity` and `group_size`, the retained row's `keep_id`, and a `kept` flag.
    The retained row has the longest original text, with ties broken by smallest ID (nulls first).
    Null, empty and blank texts form one group. Identical rows are all counted, but one is kept.
    `identity` values are only comparable within a single result.
    """
    if block_bytes < 1:
        raise ValueError(f"a block needs at least one byte, not {block_bytes}")
    text = text_or_empty(text_col)
    # The row with the smallest key in each group is retained.
    key = struct(
        (-length(text)).alias("brevity"), document_key(id_col, text_col).alias("key")
    )
    contents = docs.select(
        key.alias("doc"), remove_whitespace(text).cast("binary").alias("content")
    )

    content_ids = _compute_content_ids(_split_into_blocks(contents, block_bytes))
    groups = stage(
        content_ids.groupBy("identity").agg(
            F.min("doc").alias("keeper"), F.sum("listings").alias("count")
        )
    )
    members = salted_join(content_ids, groups, ["identity"], col("doc"), counts=groups)
    joined, result_col = join_document_results(
        docs, key, members.drop("listings").distinct(), mark_first=True
    )
    member = col(result_col)
    output_cols = {
        "identity": member["identity"],
        "keep_id": member["keeper"]["key"]["id"],
        "group_size": member["count"],
        "kept": (member["doc"] == member["keeper"]) & member["is_first"],
    }
    return joined.withColumns(output_cols).drop(result_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows retained by `mark_exact_duplicates`, with their original columns."""
    rows = docs.select(
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
        struct("*").alias("row"),
    )
    return mark_exact_duplicates(rows).filter("kept").select("row.*")


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each document into `width` blocks, with the bytes in `value` and index in `place`."""
    n_blocks = greatest(ceil(octet_length("content") / block_bytes), lit(1)).cast("int")
    block = substring("content", col("place") * block_bytes + 1, block_bytes)
    return contents.withColumn("place", explode(sequence(lit(0), n_blocks - 1))).select(
        "doc",
        n_blocks.alias("width"),
        "place",
        lit(1).cast("bigint").alias("listings"),
        block.alias("value"),
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Repeatedly encode and pair blocks until each `doc` is reduced to one ID, its `identity`."""
    completed_dfs = []
    for depth in count():
        encoded = stage(_assign_value_ids(blocks))
        content_id = struct(lit(depth).alias("depth"), "name").alias("identity")
        completed_dfs.append(
            encoded.filter("width = 1").select("doc", "listings", content_id)
        )
        remaining = encoded.filter("width > 1")
        if remaining.isEmpty():
            return reduce(DataFrame.union, completed_dfs)
        blocks = _pairs(remaining)


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Replace each `value` with an ID, `name`, built from its partition and its rank within it.

    Duplicates are aggregated map-side, so even a heavily skewed value shuffles only one row per
    task. Values that occur once keep their location through the aggregation and skip the join.
    """
    location = struct("doc", "width", "place", "listings")
    dictionary = stage(
        blocks.groupBy("value")
        .agg(F.count("*").alias("count"), F.min(location).alias("first"))
        .sortWithinPartitions("value")
        .withColumn("name", monotonically_increasing_id())
        .withColumn("value", when(col("count") > 1, col("value")))
    )
    # Hash the join key to keep the hot-key list small. Matches are still verified by value.
    key = xxhash64("value")
    duplicates = dictionary.filter("count > 1").withColumn("route", key)
    counts = duplicates.groupBy("route").agg(F.sum("count").alias("count"))
    ids = duplicates.select("route", col("value").alias("named_value"), "name")
    joined = salted_join(
        blocks.withColumn("route", key), ids, ["route"], location, counts=counts
    )
    singletons = dictionary.filter("count = 1").select("first.*", "name")
    return singletons.union(
        joined.filter("value = named_value").select(*singletons.columns)
    )


def _pairs(encoded: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's values, halving each document's width."""
    is_left = col("place") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(is_left, _NO_ID).otherwise(col("name")))
    return encoded.groupBy(
        "doc", expr("(width + 1) div 2 AS width"), expr("place div 2 AS place")
    ).agg(
        F.sum(when(is_left, col("listings"))).alias("listings"),
        struct(left.alias("left"), right.alias("right")).alias("value"),
    )
