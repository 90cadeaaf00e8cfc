"""Byte-level BPE encoding and decoding, with no shuffle.

Each task deduplicates the pre-tokens in a chunk of texts and buckets them by length into padded
matrices. Each iteration merges the leftmost lowest-rank pair in every row, shrinks the matrix by
one column, and removes the rows that have no mergeable pairs left.

Token IDs are packed into one binary value as little-endian unsigned 32-bit integers, the format
that training jobs memory-map. Use `unpack_ids` to convert them to an array.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from tabreg.llm.spans import (
    RaggedArray,
    concatenate,
    distinct,
    flatten,
    lengths_to_offsets,
    unflatten,
)
from tabreg.llm.texts import column, make_text_udf, text_or_empty, append_struct_fields
from tabreg.llm.vocabulary import NO_RANK, Vocabulary

ID_BYTES = 4

_PAD = -1

# Maximum pre-token length per bucket. The cost of merging a row is quadratic in its length.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with the packed token IDs of the full text.

    Rows are encoded independently, so duplicates get the same IDs. Null or empty text has no IDs.
    Invalid UTF-8 bytes are read as U+FFFD. An existing `ids` column is replaced.
    """
    kernel = partial(_encode, vocabulary=vocabulary)
    return docs.withColumn(
        "ids", make_text_udf(kernel, "binary")(tokenizer_input(text_col))
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the bytes for the packed IDs. Null decodes to empty bytes.

    The output is binary because a token sequence may end in the middle of a character.
    Out-of-vocabulary IDs raise an error.
    """
    kernel = partial(_decode, tokens=vocabulary.tokens)
    return encoded_df.withColumn(
        "decoded", make_text_udf(kernel, "binary")(column(ids_col))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def kernel(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        decoded = _decode(ids, vocabulary.tokens)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    round_trip_udf = make_text_udf(kernel, "ids binary, decoded binary")
    return append_struct_fields(docs, round_trip_udf(tokenizer_input(text_col)))


def unpack_ids(ids: Column) -> Column:
    """Convert packed token IDs to an array of integers."""

    def kernel(packed: pa.Array) -> pa.Array:
        data, offsets = flatten(packed)
        return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))

    return make_text_udf(kernel, "array<int>")(ids)


def count_ids(ids: Column) -> Column:
    """Return the number of token IDs in a packed value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def tokenizer_input(text_col: str) -> Column:
    """Return the text as non-null, valid UTF-8, as required by the pre-tokenizer."""
    return make_valid_utf8(text_or_empty(text_col))


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pre_tokens = vocabulary.pre_tokenizer.split(texts)
    unique_pre_tokens, inverse_indices = distinct(pre_tokens.values)
    ids = merge_pre_tokens(unique_pre_tokens, vocabulary)
    return concatenate(RaggedArray(ids.take(inverse_indices), pre_tokens.bounds))


def _decode(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = flatten(packed)
    return concatenate(RaggedArray(tokens.take(data.view("<u4")), offsets // ID_BYTES))


def merge_pre_tokens(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply BPE merges and return the packed token IDs of each pre-token."""
    data, offsets = flatten(pre_tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    symbols = vocabulary.byte_ids[data]
    # A pre-token never has more IDs than bytes, so its IDs can be stored at its byte offsets.
    ids = np.full(len(data), _PAD, "<i4")

    whole_tokens = vocabulary.tokens.take(vocabulary.whole_ids)
    match_idx = (
        pc.index_in(unflatten(data, offsets), whole_tokens).fill_null(-1).to_numpy()
    )
    ids[starts[match_idx >= 0]] = vocabulary.whole_ids[match_idx[match_idx >= 0]]

    buckets = np.where(match_idx >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        mask = np.arange(width) < lengths[rows, None]
        positions = (starts[rows, None] + np.arange(width))[mask]
        matrix = np.full(mask.shape, _PAD, np.int32)
        matrix[mask] = symbols[positions]
        ids[positions] = _merge_matrix(matrix, vocabulary)[mask]
    for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
        positions = slice(offsets[row], offsets[row + 1])
        ids[positions] = _merge_long_row(symbols[positions].tolist(), vocabulary)

    is_token = ids != _PAD
    return unflatten(ids[is_token], lengths_to_offsets(is_token)[offsets])


def _merge_matrix(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all possible BPE merges to each padded row. The result has the same shape."""
    merged = np.full_like(matrix, _PAD)
    rows = np.arange(len(matrix))
    # Pad both sides so that every merged pair has two neighbours.
    symbols = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PAD)
    ranks = vocabulary.pair_ranks(symbols[:, :-1], symbols[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), pos]
        done = min_ranks == NO_RANK
        merged[rows[done], : symbols.shape[1] - 2] = symbols[done, 1:-1]
        rows, symbols, ranks, pos, min_ranks = (
            array.compress(~done, axis=0)
            for array in (rows, symbols, ranks, pos, min_ranks)
        )

        shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
        symbols = np.where(shift_mask, symbols[:, 1:], symbols[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        row_idx = np.arange(len(rows))
        new_ids = vocabulary.merged_ids[min_ranks]
        symbols[row_idx, pos] = new_ids
        ranks[row_idx, pos - 1] = vocabulary.pair_ranks(
            symbols[row_idx, pos - 1], new_ids
        )
        ranks[row_idx, pos] = vocabulary.pair_ranks(new_ids, symbols[row_idx, pos + 1])
    return merged


def _merge_long_row(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge a row too long for any bucket using a heap, in the same order as `_merge_matrix`."""
    end = len(symbols)
    prev_idx = list(range(-1, end))
    next_idx = list(range(1, end + 1))

    def iter_candidates(*positions: int) -> Iterator[tuple[int, int]]:
        for left in positions:
            if left >= 0 and symbols[left] != _PAD and next_idx[left] < end:
                rank = vocabulary.pair_ranks.rank(
                    symbols[left], symbols[next_idx[left]]
                )
                if rank != NO_RANK:
                    yield rank, left

    heap = sorted(iter_candidates(*range(end)))
    while heap:
        rank, left = heapq.heappop(heap)
        if (rank, left) in iter_candidates(left):
            right = next_idx[left]
            symbols[left], symbols[right] = vocabulary.merged_ids.item(rank), _PAD
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for candidate in iter_candidates(prev_idx[left], left):
                heapq.heappush(heap, candidate)
    return symbols
