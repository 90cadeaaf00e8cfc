"""Pack documents into fixed-size training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the whole corpus is planned from a length histogram
with at most `capacity` entries. The plan is a list of bin patterns, each with the number of
sequences that use it. Spark assigns row numbers within each length, and a piece's row number
determines its position. Sharding costs no packing efficiency, and the file layout doesn't matter.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tabreg.llm.bpe import ID_BYTES, count_ids, encode
from tabreg.llm.staging import stage
from tabreg.llm.texts import column, unique_column_name, append_struct_fields
from tabreg.llm.vocabulary import Vocabulary
from tabreg.runtime import local_frame, broadcast_if_small

SEQUENCE_TOKENS = 2048

# One length may account for a large share of the pieces, so row numbering is salted to limit skew.
_NUM_SALTS = 1024

_SLOT_SCHEMA = (
    "length bigint, first_number bigint, end_number bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def encode_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: the id, `piece` (zero-based), `start`, `length` and the packed `ids`.
    All pieces but the first are full. A null or empty text yields one piece holding only `end_id`.
    Rows are split independently, including duplicates and rows with a null id.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    terminated_ids = concat("ids", lit(end_id.to_bytes(ID_BYTES, "little")))
    encoded = encode(texts, vocabulary).select("id", terminated_ids.alias("ids"))

    n_tokens = count_ids(col("ids"))
    last_piece = floor((n_tokens - 1) / capacity).cast("int")
    end = n_tokens - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    piece_ids = substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
    return encoded.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        col("id").alias(id_col),
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        piece_ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Append each piece's zero-based `sequence_id` and its `offset`, packed contiguously from 0.

    Only `length` is required; a value outside 1 to `capacity` raises ValueError. All other columns
    are shuffled once, so drop any that aren't needed. Duplicate rows each get their own position.
    Pieces of equal length are ordered by row hash, so the result is deterministic.
    """
    staged = stage(
        pieces.select(
            struct("*").alias("row"), col("length").cast("bigint")
        ).withColumn("order", xxhash64("row"))
    )
    length = col("length")
    histogram = dict(
        staged.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length of 1 to {capacity}"
        )

    slots = local_frame(staged.sparkSession, _slots(histogram, capacity), _SLOT_SCHEMA)
    position = expr(
        "struct(first_sequence + (number - first_number) div per_sequence AS sequence_id, "
        "first_offset + (number - first_number) % per_sequence * length AS offset)"
    )
    position_col = unique_column_name(pieces, "_place")
    packed_pieces = (
        _number_by_length(staged)
        .join(broadcast_if_small(slots), "length")
        .filter("first_number <= number AND number < end_number")
        .select("row.*", position.alias(position_col))
    )
    return append_struct_fields(packed_pieces, col(position_col)).drop(position_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the `offsets` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    offsets = col("pieces.offset").alias("offsets")
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids.alias("ids"), offsets)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Fill bins sequentially, yielding each bin's pattern of lengths and its number of uses.

    Each bin is filled greedily with the longest piece that fits. Its smallest piece is then
    replaced by the best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            smallest = int(candidates[-1])
            pattern[smallest] = min(int(remaining[smallest]), free_space // smallest)
            remaining[smallest] -= pattern[smallest]
            free_space -= smallest * pattern[smallest]

        pair = _best_fit_pair(remaining, free_space + smallest)
        should_swap = sum(pair) > smallest
        if should_swap:
            np.subtract.at(remaining, list(pair), 1)
            pattern = pattern + Counter(pair) - Counter([smallest])
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        remaining[smallest] += should_swap
        yield pattern, repeats + 1


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Find the two remaining lengths that best fill `free_space`; ties go to the most even pair."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best]), int(shorter[best])


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as `_SLOT_SCHEMA` rows, each a row-number range for one length."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, n_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_number = assigned_counts[length]
            assigned_counts[length] += count * n_sequences
            yield length, first_number, assigned_counts[
                length
            ], count, sequence_id, offset
            offset += length * count
        sequence_id += n_sequences


def _number_by_length(df: DataFrame) -> DataFrame:
    """Append `number`, a zero-based row number within each length."""
    salted = df.withColumn("salt", pmod("order", lit(_NUM_SALTS)))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    salt_offsets = salted.groupBy("length", "salt").count().withColumn("before", offset)
    local_index = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "number", col("before") + local_index
    )
