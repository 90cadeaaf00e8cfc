"""Tests for URL segmentation, naive Bayes scoring and filter rules. All hosts are synthetic."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tabreg.llm import segmentation, url_filter
from tabreg.llm.url_filter import ALLOW, BLOCK, Rule
from tabreg.runtime import local_frame
from tests.brute_force import assert_rows
from tests.llm.corpora import assert_rows_equal, make_documents, deterministic_settings

WORDS = "best cheap garden tools news daily roads side online jackpot example com org"


@pytest.fixture(scope="module")
def lexicon(spark):
    docs = make_documents(spark, [(1, WORDS.title()), (2, None)])
    return segmentation.build_lexicon(docs, col("text"), url_filter.SUSPECT_WORDS)


def make_pages(spark, urls):
    return local_frame(spark, zip(urls), "url string")


@deterministic_settings
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(-12, -1)),
)
def test_segment_returns_most_probable_split(text, log_probs):
    def score(words):
        return sum(
            log_probs.get(word, math.log(1e-6 / 26 ** len(word))) for word in words
        )

    splits = (
        split
        for n in range(len(text))
        for split in combinations(range(1, len(text)), n)
    )
    best_score = max(
        score(text[a:b] for a, b in pairwise([0, *split, len(text)]))
        for split in splits
    )
    words = segmentation.segment(text, log_probs)
    assert "".join(words) == text and score(words) == pytest.approx(best_score)


def test_tokenize_urls_splits_hosts_into_lexicon_words(spark, lexicon):
    urls = ["http://BestCheapPills24.com/Buy/now?x=y", "http://roadsidezq.org", None]
    tokens = dict(
        url_filter.tokenize_urls(make_pages(spark, urls), lexicon)
        .drop("path")
        .collect()
    )
    assert tokens["bestcheappills24.com"] == [
        "best",
        "cheap",
        "pills",
        "com",
        "/buy",
        "/now",
    ]
    assert "ads" not in tokens["roadsidezq.org"] and tokens[""] == []


def test_log_odds_match_multinomial_naive_bayes(spark):
    labels = {"xxy": True, "yz": False, "zzy": False, "xq": None}
    rows = [(host, list(host), label) for host, label in labels.items()]
    urls_df = local_frame(
        spark, rows, "host string, tokens array<string>, blocked boolean"
    )
    urls_df = urls_df.withColumn("path", lit(""))
    blocked = Counter("xxy")
    allowed = Counter("yzzzy")

    def smoothed_prob(counts, token):
        return (
            0.9 * counts[token] / counts.total() + 0.1 * (blocked + allowed)[token] / 8
        )

    weights = {
        token: math.log(smoothed_prob(blocked, token) / smoothed_prob(allowed, token))
        for token in "xyz"
    }
    expected = [
        (host, "", math.log(2 / 3) + sum(weights.get(token, 0) for token in tokens))
        for host, tokens, _ in rows
    ]
    assert_rows(
        url_filter.score_urls(urls_df, url_filter.fit_url_model(urls_df, 0.1)), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_rules_take_precedence_and_model_learns_cooccurring_tokens(spark, lexicon):
    rules = [Rule(BLOCK, "org"), Rule(ALLOW, "casino.org", "/help/")]
    expected = [
        *[("https://dailynews.com/garden", None, ALLOW)] * 500,
        *((f"https://gardentools.com/{i}", None, ALLOW) for i in range(40)),
        *((f"https://onlinecasinojackpot.com/{i}", None, BLOCK) for i in range(10)),
        ("https://jackpot-online.com/", None, BLOCK),
        ("https://www.casino.org/help/x", "casino.org/help/", ALLOW),
        ("https://mycasino.org/help/x", "org/", BLOCK),
        (f"https://{'gardentools' * 300}.com/{'x/' * 5000}", None, ALLOW),
        *((url, None, ALLOW) for url in (None, "", "casino.com/")),
    ]
    verdicts_df = url_filter.filter_urls(
        make_pages(spark, [row[0] for row in expected]), lexicon, rules
    )
    assert_rows_equal(verdicts_df.select("url", "rule", "verdict"), expected)


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "example.org")
