"""Test block-based exact deduplication against a reference that groups by the full text."""

from collections import defaultdict
from itertools import product

import pytest

from tabreg.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    edge_case_rows,
    split_words,
)


def group_by_text(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for group in groups.values():
        group.sort(
            key=lambda row: (-len(row[1] or ""), row[0] is not None, row[0] or 0)
        )
        yield from (
            (*row, group[0][0], len(group), i == 0) for i, row in enumerate(group)
        )


@pytest.mark.usefixtures("many_partitions")
def test_marks_duplicates_in_edge_case_rows(odd_docs):
    assert_rows_equal(
        mark_exact_duplicates(odd_docs).drop("identity"),
        group_by_text(edge_case_rows()),
    )


def test_distinct_short_texts_get_unique_identities(spark):
    texts = ["".join(letters) for n in range(9) for letters in product("aé", repeat=n)]
    rows = list(
        enumerate([*texts, *(" ".join(text) for text in texts[::3]), *["aéaéa"] * 400])
    )
    marked_df = mark_exact_duplicates(make_documents(spark, rows), block_bytes=2)
    assert_rows_equal(marked_df.drop("identity"), group_by_text(rows))
    assert marked_df.select("identity").distinct().count() == len(texts)


def test_drop_exact_duplicates_keeps_one_row_per_group(spark):
    rows = [(2, "a b"), (2, "a b"), (1, "ab"), (3, None), (4, ""), (5, "A b")]
    deduped_df = drop_exact_duplicates(make_documents(spark, rows))
    assert_rows_equal(deduped_df, [(2, "a b"), (3, None), (5, "A b")])
