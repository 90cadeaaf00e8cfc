"""Test that operators accept custom id and text columns and preserve other columns of any name."""

import pytest
from pyspark.sql.functions import lit, nullif

from tabreg.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    packing,
    quality,
    segmentation,
    simhash,
    suffix_tree,
    token_counts,
    url_filter,
)
from tabreg.runtime import local_frame
from tests.compare import assert_same_rows
from tests.llm.corpora import prose

ID = {"id_col": "the.id"}
TEXT = {"text_col": "the body"}

# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    doc_id text doc id row count name term line lines length ids kept matches n_tokens score
    host rule fingerprint _doc _DOC_ _result _fields _lines _blank _place _verdict a.b
""".split()

OPERATORS = {
    "encode": lambda docs, vocabulary: bpe.round_trip(docs, vocabulary, **TEXT),
    "count": lambda docs, vocabulary: token_counts.count_tokens(
        docs, vocabulary, **ID, **TEXT
    ),
    "pack": lambda docs, vocabulary: packing.pack_pieces(
        packing.encode_and_split(docs, vocabulary, **ID, **TEXT)
    ),
    "licenses": lambda docs, _: licenses.scan_licenses(docs, **TEXT),
    "lines": lambda docs, _: line_dedup.dedup_lines(docs, **ID, **TEXT),
    "mark copies": lambda docs, _: exact_dedup.mark_exact_duplicates(
        docs, **ID, **TEXT
    ),
    "drop copies": lambda docs, _: exact_dedup.drop_exact_duplicates(
        docs, **ID, **TEXT
    ),
    "group near copies": lambda docs, _: simhash.group_near_duplicates(
        docs, **ID, **TEXT
    ),
    "drop near copies": lambda docs, _: simhash.drop_near_duplicates(
        docs, **ID, **TEXT
    ),
    "judge": lambda docs, _: quality.evaluate_quality(docs, **TEXT),
    "drop junk": lambda docs, _: quality.drop_low_quality(docs, **TEXT),
    "urls": lambda docs, _: url_filter.filter_urls(
        docs, segmentation.build_lexicon(docs, lit("word")), url_col="the.id"
    ),
    "score": lambda docs, _: suffix_tree.score_texts(
        docs, suffix_tree.fit_suffix_tree(docs, max_depth=1, **TEXT), **ID, **TEXT
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, vocabulary, name):
    rows = [
        ("http://a.example/", prose(1)),
        ("b", prose(1)),
        ("c", None),
        (None, prose(2)),
    ]
    docs = local_frame(spark, rows, "`the.id` string, `the body` string").coalesce(1)
    extra_columns = {
        column: nullif(lit(column), lit("count")) for column in CONFLICTING_COLUMNS
    }
    expected = OPERATORS[name](docs, vocabulary).toArrow()
    result = OPERATORS[name](docs.withColumns(extra_columns), vocabulary).toArrow()

    assert_same_rows(result.select(expected.column_names), expected)
    for column in set(result.column_names) - set(expected.column_names):
        assert set(result[column].to_pylist()) == {
            None if column == "count" else column
        }
    if "the body" in expected.column_names:
        assert set(CONFLICTING_COLUMNS) < set(result.column_names)
