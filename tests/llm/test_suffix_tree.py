"""Test the suffix tree against a dictionary-based reference that scores one token at a time."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tabreg.llm import ngrams
from tabreg.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.brute_force import assert_rows
from tests.llm.corpora import make_documents, edge_case_rows, split_words

SETTINGS = {"max_depth": 3, "min_context_count": 2, "min_divergence": 0.01}


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_context_count, min_divergence):
        self.max_depth = max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = max(2, min_context_count)
        frequent = [
            context for context, n in self.totals.items() if context and n >= min_count
        ]
        diverging = [
            context
            for context in frequent
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(context[i:] for context in diverging for i in range(len(context))),
        }

    def events(self, text):
        """Yield (contexts, token) for each token, with the longest context first."""
        tokens = ["\n", *split_words(text, lower=True), "\n"]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[j:i]) for j in range(max(i - self.max_depth, 0), i + 1)
            ], tokens[i]

    def chance(self, context, token, left_out=0):
        count = self.after[context][token] - left_out
        total = self.totals[context] - left_out
        n_distinct = len(self.after[context])
        if not context:
            return (count + 1) / (total + n_distinct + 1)
        backoff = (n_distinct - (left_out and not count)) * self.chance(
            context[1:], token, left_out
        )
        return (max(count - 1, 0) + backoff) / total

    def divergence(self, context):
        gains = (
            n
            * math.log10(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, n in self.after[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, text):
        events = [
            (next(filter(self.states.__contains__, c)), t) for c, t in self.events(text)
        ]
        return (
            len(events),
            sum(token in self.after[()] for _, token in events),
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(state, token)) for state, token in events),
        )


def make_context_dependent_text(seed):
    """Generate text from phrases whose last word depends on up to three preceding words."""
    rng = random.Random(seed)
    phrases = [
        "the red and big fox",
        "the Blue and big whale",
        "it rains",
        "é ü",
        "x y z",
    ]
    return " ".join(
        ["once", *rng.choices(phrases, k=rng.randrange(12)), f"end{seed % 50}"]
    )


def collect_contexts(tree):
    return sorted(row.term for row in tree.contexts.collect())


def format_states(states):
    return sorted("".join(f"{token} " for token in state) for state in states)


@pytest.fixture(scope="module")
def training():
    return [
        *((100 + seed, make_context_dependent_text(seed)) for seed in range(200)),
        *edge_case_rows()[::2],
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(make_documents(spark, training), **SETTINGS)


@pytest.fixture(scope="module")
def plain(training):
    return ReferenceSuffixTree([text for _, text in training], **SETTINGS)


def test_retains_only_informative_contexts(tree, plain):
    contexts = collect_contexts(tree)
    assert contexts == format_states(plain.states)
    assert {"\n ", "red and big ", "and big "} < set(contexts)
    assert "x y z " not in contexts


@pytest.mark.parametrize("n_pairs", [60, 6000])
def test_context_count_scales_with_corpus_size(spark, n_pairs):
    rows = [(i, f"key{i % n_pairs} value{i % n_pairs}") for i in range(3 * n_pairs)]
    contexts = collect_contexts(
        fit_suffix_tree(make_documents(spark, rows), max_depth=1)
    )
    assert {f"key{i} " for i in range(n_pairs)} <= set(contexts)


def test_scoring_uses_rare_context_in_large_corpus(spark):
    rows = [
        (0, "filler " * 50_000),
        *((i, f"start{i} open sesame") for i in range(1, 5)),
    ]
    tree = fit_suffix_tree(make_documents(spark, rows))
    expected = ReferenceSuffixTree([text for _, text in rows], **SETTINGS).scores(
        "open sesame"
    )
    scored_df = score_texts(make_documents(spark, [(9, "open sesame")]), tree)
    assert_rows(scored_df, [(9, "open sesame", *expected)], tolerance=1e-9)


@pytest.mark.parametrize(
    "changed", [{}, {"min_context_count": 9}, {"min_divergence": -0.05}]
)
def test_saturated_sieves_and_split_contexts_do_not_affect_results(
    spark, monkeypatch, training, changed
):
    monkeypatch.setattr(ngrams, "_MAX_SIEVE_SLOTS", 1)
    monkeypatch.setattr(ngrams, "_BUCKET_TOKENS", 50)
    tree = fit_suffix_tree(make_documents(spark, training), **SETTINGS | changed)
    reference = ReferenceSuffixTree(
        [text for _, text in training], **SETTINGS | changed
    )
    assert collect_contexts(tree) == format_states(reference.states)
    rows = [(seed, make_context_dependent_text(seed)) for seed in range(190, 210)]
    expected = [(*row, *reference.scores(row[1])) for row in rows]
    assert_rows(
        score_texts(make_documents(spark, rows), tree), expected, tolerance=1e-9
    )


def test_probabilities_sum_to_one_for_each_state(plain):
    for state in plain.states:
        probs = (
            plain.chance(state, token) for token in [*plain.after[()], "never seen"]
        )
        assert sum(probs) == pytest.approx(1)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("frequent_bytes", [0, 3000, 10**7])
def test_scores_tokens_using_longest_matching_context(
    spark, tree, plain, frequent_bytes
):
    rows = [
        *edge_case_rows(),
        *(
            (1000 + seed, make_context_dependent_text(1000 + seed))
            for seed in range(60)
        ),
    ]
    scored_df = score_texts(
        make_documents(spark, rows), tree, frequent_bytes=frequent_bytes
    )
    assert_rows(
        scored_df, [(*row, *plain.scores(row[1])) for row in rows], tolerance=1e-9
    )


def test_scores_rare_ngrams_without_emitting_one_row_per_ngram(spark, monkeypatch):
    text = " ".join(random.Random(1).choices([f"w{i}" for i in range(40)], k=3000))
    rows = [(i, text) for i in range(30)]
    docs = make_documents(spark, rows)
    tree = fit_suffix_tree(docs)
    original_map_in_arrow = type(docs).mapInArrow
    rows_emitted = spark.sparkContext.accumulator(0)

    def map_in_arrow_spy(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                rows_emitted.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    expected = ReferenceSuffixTree([text] * len(rows), **SETTINGS).scores(text)
    scored_df = score_texts(docs, tree, frequent_bytes=0)
    assert_rows(scored_df, [(*row, *expected) for row in rows], tolerance=1e-9)
    assert rows_emitted.value < 3000 * len(rows) / 10


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_texts": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000) AS text"
    )
    batch_stats = ngrams.store(
        texts_df.mapInArrow(measure_batches, "n_texts bigint, n_bytes bigint")
    ).toPandas()
    assert batch_stats.n_texts.sum() == 200 and batch_stats.n_bytes.max() < 5 * 2**20


def test_held_out_text_scores_higher_than_reversed_text(spark, tree):
    words = make_context_dependent_text(2001).split()
    rows = [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    original_row, reversed_row = sorted(
        score_texts(make_documents(spark, rows), tree).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert 2 * original_row.score > original_row.base_score > reversed_row.score


def test_tree_fit_on_empty_corpus_returns_zero_scores(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert_rows(
        score_texts(make_documents(spark, [(1, "a b")]), tree),
        [(1, "a b", 3, 0, 0.0, 0.0)],
    )


@pytest.mark.parametrize("length", [2, 3, 4, 6])
@pytest.mark.parametrize(
    "texts",
    [
        [None],
        ["", " \t", "a"],
        ["A\x00 a\r\n É  " + "long" * 9, None, "b c d e f " * 4000],
    ],
)
def test_extracts_ngrams_without_dictionary_encoding(monkeypatch, texts, length):
    monkeypatch.delattr(ngrams, "distinct")
    rows = [["\n", *split_words(text, lower=True), "\n"] for text in texts]
    expected = [
        (n, row[i : i + length]) for n, row in enumerate(rows) for i in range(len(row))
    ]
    expected = [
        (n, f"{' '.join(ngram)} ".encode())
        for n, ngram in expected
        if len(ngram) == length
    ]
    tokens = ngrams.Tokens(pa.array(texts, pa.string()))
    starts = tokens.starts(length)
    assert (
        list(zip(tokens.owners[starts], tokens.spell(starts, length).to_pylist()))
        == expected
    )
    for end in (None, -1):
        hashes = ngrams.term_hashes(
            pa.array([ngram[:end] for _, ngram in expected], pa.binary())
        )
        assert list(hashes) == list(tokens.hashes(starts, length))


@pytest.mark.parametrize(
    "form", ["{}", "word{:04}", "a/long/common/start/{}/and/a/common/end"]
)
def test_similar_words_hash_evenly_across_buckets(form):
    hashes = ngrams.term_hashes(pa.array([form.format(i) for i in range(8000)]))
    bucket_counts = Counter(ngrams.scaled(hashes, 16))
    assert (
        len(set(hashes)) == 8000
        and len(bucket_counts) == 16
        and max(bucket_counts.values()) < 600
    )
