"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import collect_list

from tabreg.llm import line_dedup
from tabreg.llm.line_sketches import hash_words
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    edge_case_rows,
    random_sentence,
    split_words,
)


def dedup_by_all_pairs(rows, threshold):
    """Deduplicate lines by Jaccard similarity. Rows with the same id must have the same text."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        kept_lines, n_lines = [], 0
        for line in (lines := (text or "").split("\n")):
            words = set(split_words(line))
            if not any(
                len(words & other) * denominator >= len(words | other) * numerator
                for other in seen
            ):
                kept_lines.append(line)
            if words:
                seen.append(words)
                n_lines += 1
        results[doc_id] = (
            doc_id,
            text and "\n".join(kept_lines),
            n_lines,
            len(lines) - len(kept_lines),
        )
    return [results[doc_id] for doc_id, _ in rows]


def apply_random_edits(rng, line, n_edits):
    words = line.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_sentence(rng, 1).split()[
            : rng.randrange(2)
        ]
    return " ".join(words)


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_matches_reference_above_and_below_threshold(spark, threshold):
    rng = random.Random(1)
    originals = [random_sentence(rng, n) for n in [*range(1, 30), 45, 90, 200, 400]]
    lines = [
        apply_random_edits(rng, line, rng.randrange(len(line.split()) // 3 + 2))
        for line in rng.choices(originals, k=900) + [originals[24]] * 400
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::200])) for doc_id in range(200)]
    deduped_df = line_dedup.dedup_lines(make_documents(spark, rows), threshold)
    assert_rows_equal(deduped_df, dedup_by_all_pairs(rows, threshold))


@pytest.mark.usefixtures("many_partitions")
def test_handles_edge_cases_and_near_duplicates_of_removed_lines(spark):
    chain = [(100, "a b c d"), (101, "a b c d e\n\nend"), (102, "b c d e\nlast")]
    text_by_id = dict(edge_case_rows())
    rows = [
        *(row for row in edge_case_rows() if text_by_id[row[0]] == row[1]),
        *chain,
        chain[1],
    ]
    expected = dedup_by_all_pairs(rows, 0.8)
    assert expected[-3:-1] == [(101, "\nend", 2, 1), (102, "last", 2, 1)]
    deduped_df = line_dedup.dedup_lines(make_documents(spark, rows))
    assert_rows_equal(deduped_df, expected)


def test_splits_words_on_ascii_whitespace_only(spark):
    separators = [" ", "\t", "\v", "\f", "\r", " \t ", "\u00a0", "\u2003", "\x1f"]
    rows = [(doc_id, f"one{s}two{s}three\n{s}") for doc_id, s in enumerate(separators)]
    expected = dedup_by_all_pairs(rows, 0.8)
    assert [row[2:] for row in expected] == [(1, 0), *[(1, 1)] * 5, *[(2, 0)] * 3]
    deduped_df = line_dedup.dedup_lines(make_documents(spark, rows))
    assert_rows_equal(deduped_df, expected)


def test_words_with_colliding_hashes_remain_distinct(spark):
    words_df = spark.range(300_000).selectExpr(
        "concat('w', id) AS word", "concat('w', id) AS text"
    )
    hash_groups_df = (
        hash_words(words_df).groupBy("hashes").agg(collect_list("word").alias("words"))
    )
    word_a, word_b = hash_groups_df.filter("size(words) = 2").first().words
    lines = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} x",
        f"{word_b} x",
    ]
    rows = list(enumerate(lines))
    expected = dedup_by_all_pairs(rows, 0.8)
    assert [row[-1] for row in expected] == [0, 1, 0, 0]
    conf_before = spark.conf.getAll
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert_rows_equal(line_dedup.dedup_lines(make_documents(spark, rows)), expected)
    assert conf_before.items() <= spark.conf.getAll.items()
    assert spark.conf.get("parquet.enable.dictionary", None) is None
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    original = random_sentence(rng, 60)
    rows = [
        (doc_id, f"{apply_random_edits(rng, original, 2)} {doc_id}")
        for doc_id in range(3000)
    ]
    assert (
        line_dedup.dedup_lines(make_documents(spark, rows))
        .filter("n_removed = 0")
        .count()
        == 1
    )
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(odd_docs, threshold):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.dedup_lines(odd_docs, threshold)
