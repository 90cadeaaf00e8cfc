"""Test text jobs on typical, edge-case and empty tables against SQL and the tokenizer libraries."""

import re
import zlib
from hashlib import sha256

import pytest

from tabreg.llm import queries, queries_sql, staging
from tabreg.llm.exact_dedup import mark_exact_duplicates
from tabreg.llm.line_dedup import dedup_lines
from tests.brute_force import assert_rows
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    edge_case_rows,
    pack_ids,
    read_document_rows,
    write_tables,
)
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffix_tree import ReferenceSuffixTree

JOBS = [
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.license_scan,
    queries.deduplicated_lines,
    queries.exact_duplicates,
    queries.simhash_components,
    queries.document_token_counts,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.suffix_tree_scores,
]

# Synthetic URLs, some of them malformed.
URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/x",
    ),
    *(
        "HTTP://A.Example.NET/en/1?q=/x#y",
        "http://a.example.net/EN/",
        "http://myexample.net/en/",
    ),
    *(
        "http://example.com/de",
        "http://example.com/de/\n",
        "http://É.org/fr/",
        "x://a.org:80/fr/",
    ),
    *("http://a.com?to=http://b.net/", "http://a.net#/", "http://u@a.net//"),
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(text for _, text in edge_case_rows()),
        labels=[(0, 1), (12, 0), (14, 1), (15, None), (999, 0)],
        pages=[
            (page_id, url, url and "<p>An example</p>")
            for page_id, url in enumerate(URLS)
        ],
    )


@pytest.fixture(params=["small_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.license_scan, queries_sql.LICENSE_PHRASES_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES_SQL),
        (queries.url_verdicts, queries_sql.URL_RULES_SQL),
    ],
    ids=["exact duplicates", "licenses", "quality", "urls"],
)
def test_job_matches_reference_sql_on_shared_columns(spark, corpus, job, sql):
    expected = run_sql(corpus, sql)
    assert_same_rows(
        job(spark, corpus).toArrow().select(expected.column_names), expected
    )


def test_token_digests_counts_and_pieces_match_reference(
    spark, corpus, tiktoken_encoding, library_ids
):
    encode = tiktoken_encoding().encode_ordinary
    digests = []
    counts = []
    pieces = []
    for doc_id, text in read_document_rows(corpus):
        text_bytes, tiktoken_ids, ids = (
            (text or "").encode(),
            encode(text or ""),
            library_ids(text),
        )
        hashes = (
            sha256(content).hexdigest()
            for content in (pack_ids(tiktoken_ids), text_bytes)
        )
        digests.append((doc_id, len(tiktoken_ids), *hashes))
        counts.append((doc_id, len(text_bytes), len(ids), len(ids) > 512))
        ends = sorted(range(len(ids) + 1, 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(pack_ids([*ids, 0][start:end]))
            pieces.append((doc_id, piece, start, end - start, checksum))
    assert_rows_equal(queries.bpe_round_trip(spark, corpus), digests)
    assert_rows_equal(queries.document_token_counts(spark, corpus), counts)
    assert_rows_equal(
        queries.packed_sequences(spark, corpus).drop("sequence_id", "offset"), pieces
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, odd_corpus):
    expected = [
        (i, f"{reference_fingerprint(text):016x}")
        for i, text in read_document_rows(odd_corpus)
    ]
    components_df = queries.simhash_components(spark, odd_corpus)
    assert_rows_equal(components_df.select("doc_id", "fingerprint"), expected)


def test_held_out_documents_are_scored_but_excluded_from_training(spark, small_dir):
    rows = [
        (i, zlib.crc32(str(i).encode()) % 7 == 2, text)
        for i, text in read_document_rows(small_dir)
    ]
    reference = ReferenceSuffixTree(
        [text for _, held_out, text in rows if not held_out], 3, 2, 0.01
    )
    scores = {doc_id: reference.scores(text) for doc_id, _, text in rows}
    expected = [
        (i, held_out, *scores[i][:2], reference.totals[()], *scores[i][2:])
        for i, held_out, _ in rows
    ]
    assert_rows(queries.suffix_tree_scores(spark, small_dir), expected, tolerance=1e-9)
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in expected
            if held_out
        )
        > 0
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [queries.bpe_round_trip, queries.license_scan, queries.quality_verdicts]
)
def test_row_wise_jobs_use_one_python_udf_node_and_no_shuffle(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("dedup", [dedup_lines, mark_exact_duplicates])
def test_deduplication_avoids_python_udfs_and_cross_joins(spark, monkeypatch, dedup):
    plans, original_write = [], staging.write_through
    monkeypatch.setattr(
        staging,
        "write_through",
        lambda df: plans.append(get_physical_plan(df)) or original_write(df),
    )
    plans.append(get_physical_plan(dedup(make_documents(spark, [(1, "x" * 1500)]))))
    assert len(plans) > 3 and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
