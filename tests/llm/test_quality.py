"""Test the linear-chain CRF against brute force, and quality classification on synthetic text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabreg.llm import quality
from tabreg.llm.crf import LinearChainCRF, fit_crf
from tabreg.runtime import local_frame
from tabreg.sources.tables import read_table
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    prose,
    deterministic_settings,
    random_sentence,
)


def menu(seed, n_lines=4):
    return prose(seed, n_lines).replace(" ", " | ")


@deterministic_settings
@given(st.integers(0, 999).map(np.random.default_rng), st.integers(1, 6))
def test_viterbi_and_forward_backward_match_brute_force(rng, length):
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(length, 3))
    labellings = np.array(list(product([0, 1], repeat=length)))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in labellings
    ]
    probs = np.exp(labellings @ features @ model.weights + transition_scores)
    probs /= probs.sum()

    decoded = model.decode(
        np.vstack([features, features]), np.array([0, length, length, 2 * length])
    )
    assert decoded.tolist() == labellings[probs.argmax()].tolist() * 2
    marginals, transitions = model.posteriors(features[None])
    np.testing.assert_allclose(marginals[0], probs @ labellings)
    assert transitions[0, 1] == pytest.approx(
        probs @ (np.diff(labellings) > 0).sum(axis=1)
    )


def test_training_learns_informative_feature_and_label_transitions():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random((200, 12)) < 0.1, axis=1) % 2
    features = rng.normal(size=(200, 12, 2))
    features[..., 0] += 2 * labels - 1
    model = fit_crf(features, labels, LinearChainCRF(np.zeros(2), np.zeros((2, 2))))
    assert model.weights == pytest.approx([2, 0], abs=0.3)
    decoded = model.decode(features.reshape(-1, 2), np.arange(201) * 12)
    assert (decoded == labels.ravel()).mean() > (
        (features[..., 0] > 0) == labels
    ).mean() + 0.05


def test_content_share_determines_whether_document_is_kept(spark):
    texts = [
        f"{prose(1, 6)}\n\n{menu(2, 2)}",
        f"{prose(3, 2)}\n{menu(4, 6)}",
        "Too short.",
        None,
    ]
    results = sorted(
        quality.evaluate_quality(make_documents(spark, enumerate(texts))).collect()
    )
    assert [row.kept for row in results] == [True, False, False, False]
    assert [row.base_failed for row in results] == [False, False, True, True]
    assert results[0].content_lines == [True] * 6 + [False] * 2
    assert (
        results[0].content_share
        == len("".join(prose(1, 6).split())) / results[0].word_chars
    )
    assert (results[3].content_lines, results[3].content_share) == ([], 0)


def test_ambiguous_line_inherits_label_from_adjacent_lines(spark):
    texts = [
        f"{make_text(1, 1)}\nRead on\n{make_text(2, 1)}" for make_text in (prose, menu)
    ]
    results = sorted(
        quality.evaluate_quality(make_documents(spark, enumerate(texts))).collect()
    )
    assert [row.content_lines for row in results] == [[True] * 3, [False] * 3]


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text_with_repeats(n_words):
        return " ".join([*"abcde", *(f"w{i}" for i in range(n_words - 10)), *"abcde"])

    rng = random.Random(1)
    texts = [
        random_sentence(rng, 10),
        random_sentence(rng, 9),
        make_text_with_repeats(50),
        make_text_with_repeats(49),
    ]
    quality_df = quality.evaluate_quality(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        quality_df.select("doc_id", "base_failed"),
        enumerate([False, True, False, True]),
    )


def test_held_out_predictions_match_labels(spark, medium_dir):
    docs, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_line_model(docs, labels_df.where("doc_id % 2 = 0"))
    refit_model = quality.fit_line_model(
        docs.repartition(5), labels_df.where("doc_id % 2 = 0")
    )
    assert (
        model.weights.tolist()
        == refit_model.weights.tolist()
        != quality.DEFAULT_LINE_MODEL.weights.tolist()
    )

    held_out_df = quality.evaluate_quality(docs, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    predictions = held_out_df.toPandas().query("not base_failed")
    assert predictions.kept[predictions.quality == 1].mean() > 0.99
    assert predictions.kept[predictions.quality == 0].mean() < 0.1


def test_fit_returns_default_model_without_usable_labels(spark):
    labels_df = local_frame(
        spark, [(1, None), (2, 1), (None, 0)], "doc_id bigint, quality int"
    )
    docs = make_documents(spark, [(1, prose(1)), (2, None)])
    assert quality.fit_line_model(docs, labels_df) is quality.DEFAULT_LINE_MODEL
