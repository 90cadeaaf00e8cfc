"""Test document splitting and sequence packing against a reference that fills one bin at a time."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabreg.llm import packing
from tabreg.runtime import local_frame
from tests.llm.corpora import (
    assert_rows_equal,
    edge_case_rows,
    pack_ids,
    deterministic_settings,
)


def reference_bin_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a) for i, a in enumerate(remaining) for b in remaining[i + 1 :]
        ]
        if swap_candidates := [
            pair for pair in pairs if current_bin[-1] < pair[0] <= free_space
        ]:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(swap_candidates)[1:]:
                current_bin.append(length)
                remaining.remove(length)
        yield sorted(current_bin)


def planned_bins(lengths, capacity):
    plan = packing.best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=10))
def test_plan_matches_reference_bin_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert planned_bins(lengths, 30) == list(reference_bin_packing(lengths, 30))


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**8) for length in range(1, 2049)}
    plan = list(packing.best_two_fit(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 2048


@pytest.mark.usefixtures("many_partitions")
def test_sequences_contain_every_token_once_without_gaps(
    odd_docs, vocabulary, library_ids
):
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*library_ids(text), 0]
        ends = sorted(range(len(ids), 0, -64))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, pack_ids(ids[start:end]))
            )
    packed_df = packing.pack_pieces(
        packing.encode_and_split(odd_docs, vocabulary, 64), 64
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    sizes = [
        len(sequences[sequence_id].ids) // 4 for sequence_id in range(len(sequences))
    ]
    assert sizes == [
        sum(lengths) for lengths in planned_bins([row[3] for row in expected], 64)
    ]
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.offsets.count(piece.offset) == 1


def test_packing_is_independent_of_partitioning_and_column_names(spark):
    length_expr = "IF(id % 3 = 0, 5, id % 9 + 1) AS length"
    pieces_df = spark.range(3000).selectExpr("id AS row", "id AS salt", length_expr)
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert_rows_equal(
        packing.pack_pieces(pieces_df.repartition(5), 10), packed_df.collect()
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == 3000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        packing.pack_pieces(local_frame(spark, [(3,), (length,)], "length int"), 10)
