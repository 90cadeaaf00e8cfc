"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tabreg.llm import staging
from tabreg.sources.tables import read_table
from tests.llm.corpora import assert_rows_equal, make_documents, prose, write_tables

FOOTER = "Sign up for our letter to hear about new stories first."

TEXTS = {
    1: f"{prose(1, 30)}\n{FOOTER}",
    2: f"{prose(2)}\n{FOOTER.replace('letter', 'mail')}",
    3: prose(3).replace(" ", " ### "),
    4: prose(2),
    5: f"{prose(1, 30)}\n{FOOTER}".replace("\n", " "),
    6: None,
    7: prose(7, 120),
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [(doc_id, text, None, text and len(text)) for doc_id, text in TEXTS.items()]
    labels = [(1, 1), (2, 1), (3, 0), (7, 1)]
    return write_tables(
        tmp_path_factory.mktemp("raw"), documents=rows + rows[-1:], labels=labels
    )


@pytest.fixture(scope="module")
def results(spark, corpus):
    tables = [read_table(spark, corpus, "documents")]
    for _, run_stage in corpus_pipeline.STAGES:
        tables.append(staging.stage(run_stage(spark, tables[-1], corpus)))
    return tables


def test_each_filter_stage_removes_expected_content(results):
    raw_df, *filtered_dfs, _ = results
    assert all(docs.dtypes == raw_df.dtypes for docs in filtered_dfs)
    ids_by_stage = [
        sorted(row.doc_id for row in docs.collect()) for docs in filtered_dfs
    ]
    assert ids_by_stage == [[1, 2, 4, 5, 7, 7], [1, 2, 5, 7, 7], [1, 2, 7]]
    texts = {1: TEXTS[1], 2: prose(2), 7: TEXTS[7]}
    assert_rows_equal(
        filtered_dfs[-1], [(i, text, None, len(text)) for i, text in texts.items()]
    )


def test_all_remaining_tokens_are_packed(results, library_ids):
    expected = [
        (row.doc_id, len(library_ids(row.text)) + 1) for row in results[-2].collect()
    ]
    assert_rows_equal(results[-1].groupBy("doc_id").sum("length"), expected)


def test_recovers_from_shuffle_output_loss_at_every_step(
    spark, corpus, results, monkeypatch
):
    original_write = staging.write_through
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_output_and_write(df):
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        return original_write(df)

    monkeypatch.setattr(staging, "write_through", drop_shuffle_output_and_write)
    assert_rows_equal(corpus_pipeline.run(spark, corpus), results[-1].collect())


@pytest.mark.parametrize(("number", "n_rows"), [(0, 3), (1, 5), (2, 3), (3, 5)])
def test_each_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, number, n_rows
):
    rows = [(None, prose(1)), (1, prose(2)), (1, prose(2)), (2, None), (3, "")]
    columns = [
        "others",
        "n_removed",
        "n_lines",
        "kept",
        "row",
        "length",
        "offset",
        "_doc",
        "a.b",
    ]
    docs = make_documents(spark, rows).withColumns(
        {name: lit(name) for name in columns}
    )
    result = corpus_pipeline.STAGES[number][1](spark, docs, str(tmp_path)).collect()
    assert len(result) == n_rows
    if number < 3:
        assert set(result) <= set(docs.collect())


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
