"""Score texts with a probabilistic suffix tree over words: a variable-order Markov model.

Tokens are a text's ASCII-lowercased words, followed by an end-of-text marker. The root is a
unigram model with add-one smoothing. A context is added to the tree if its next-token distribution
diverges enough from that of its suffix. Its counts are discounted by one, and the freed
probability mass is redistributed according to the suffix's distribution:

    P(w | s) = (max(count(s w) - 1, 0) + followers(s) * P(w | suffix of s)) / count(s)

A token is scored in the state of its longest matching context. In log space, that is the root's
score, plus an *escape* (backoff) weight for each state on the path from the root, plus a *lift* for
each of those states in which the token occurred more than once. A text's score is therefore a sum
of weights over its terms. In any text, a context occurs as often as the n-gram with the same
tokens, so both weights are stored on the n-gram.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    log10,
    make_valid_utf8,
    substring_index,
    when,
    zeroifnull,
)

from tabreg.llm.gram_sums import sum_ngram_gains
from tabreg.llm.ngrams import (
    BOUNDARY,
    Tokens,
    ngram_context,
    count_continuations,
    store,
)
from tabreg.llm.term_sums import MAX_FREQUENT_BYTES, Terms, count_terms, sum_weights
from tabreg.llm.texts import document_key, join_document_results, text_or_empty
from tabreg.runtime import local_frame

MAX_DEPTH = 3
# The leave-one-out divergence estimate needs at least two occurrences of a context.
MIN_CONTEXT_COUNT = 2
MIN_DIVERGENCE = 0.01

_ROOT = ""


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model, held in materialized tables with one row per `term` that grow with the data.

    `contexts` holds the states. `weights` holds one table per n-gram order, starting with unigrams.
    """

    contexts: DataFrame
    weights: tuple[DataFrame, ...]
    train_tokens: int
    vocabulary_size: int


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    max_depth: int = MAX_DEPTH,
    min_context_count: int = MIN_CONTEXT_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
) -> SuffixTree:
    """Fit a tree on the full text of every row, including duplicates, with one pass per depth.

    A context of up to `max_depth` tokens is a candidate if it occurs at least twice and at least
    `min_context_count` times. It is retained, along with its suffixes, if its Kullback-Leibler
    divergence from its suffix reaches `min_divergence`, in log10 units. The estimate is
    leave-one-out, since raw counts over such a large vocabulary diverge by chance alone.
    An empty corpus produces a root-only tree that scores every text as 0.
    """
    spark = docs.sparkSession
    text = make_valid_utf8(text_or_empty(text_col))
    term, count = col("term"), col("count")
    words = store(
        count_terms(docs, text, _extract_words).withColumn("term", term.cast("string"))
    )
    total, vocabulary_size = words.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    ngrams = words.withColumns(
        {
            "probability": (count + 1) / (total + vocabulary_size + 1),
            "left_out": count / max(total + vocabulary_size, 1),
        }
    )
    # One occurrence is held out and one discounted, so a context's divergence is positive only if
    # some token follows it at least three times. Singletons contribute only to context totals.
    min_count, min_top_count = (2, 3) if min_divergence > 0 else (1, 1)
    min_total = max(MIN_CONTEXT_COUNT, min_context_count, min_top_count)
    lifts, candidates = [], []
    for depth in range(1, max_depth + 1):
        frequent = ngrams.filter(count >= min_total)
        if depth > 1:
            frequent = frequent.filter(~term.endswith(BOUNDARY))
        if frequent.isEmpty():
            break
        continuations = count_continuations(
            docs, text, frequent, depth, total, min_count, min_top_count
        )
        continuations = continuations.filter(col("total") >= min_total)
        ngrams = _smooth_ngrams(continuations, ngrams.filter(count >= min_count), depth)
        lifts.append(
            ngrams.filter(count > 1).selectExpr(
                "context", "term", "count", "lift AS gain"
            )
        )
        candidates.append(_score_contexts(ngrams).withColumn("depth", lit(depth)))

    states = local_frame(spark, [], "term string, count bigint, gain double, depth int")
    if candidates:
        states = store(
            _prune_contexts(store(_union(candidates)), len(candidates), min_divergence)
        )
    states_by_depth = [
        states.filter(col("depth") == n + 1).drop("depth") for n in range(len(lifts))
    ]
    root = local_frame(
        spark, [(_ROOT, max(total, 1), 1)], "term string, count bigint, tokens int"
    )
    words = words.withColumns({"known": lit(1), "log_count": log10(count + 1)})
    tables = [_union([root, words]).withColumn("gain", lit(0.0))]
    for depth_lifts, depth_states in zip(lifts, states_by_depth):
        retained_contexts = depth_states.select(term.alias("context"))
        tables[-1] = _add_escape_gains(tables[-1], depth_states, len(tables))
        tables.append(
            depth_lifts.join(retained_contexts, "context", "semi").drop("context")
        )
    weights = (
        store(table.fillna(0).withColumn("term", term.cast("binary")))
        for table in tables
    )
    return SuffixTree(
        _union([root, states]).select("term"), tuple(weights), total, vocabulary_size
    )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """Append `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score`.

    The scores are the text's log10 probability under the root alone and under the full tree.
    Null, empty and blank texts contain only the end marker. Every row gets its own scores,
    including duplicate rows and rows with a null or non-unique id.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(
        key.alias("doc"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    words, *ngram_tables = tree.weights
    weight_cols = ["tokens", "known", "log_count", "gain"]
    # Materialize one n-gram order at a time so only that order's shuffle files are on disk.
    subtotals = [
        store(
            sum_weights(
                texts, _extract_words_and_root, words, weight_cols, frequent_bytes
            )
        )
    ]
    n_tokens = int(subtotals[0].agg(F.sum("tokens")).first()[0] or 0)
    for order, ngrams in enumerate(ngram_tables, 2):
        subtotals.append(
            store(sum_ngram_gains(texts, ngrams, order, n_tokens, frequent_bytes))
        )
    totals = (
        _union(subtotals)
        .groupBy("doc")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
    joined, result_col = join_document_results(docs, key, totals)
    sums = col(result_col)
    log_normalizer = math.log10(tree.train_tokens + tree.vocabulary_size + 1)
    base_score = sums["log_count"] - sums["tokens"] * log_normalizer
    output_cols = {
        "n_tokens": sums["tokens"].cast("bigint"),
        "n_known": sums["known"].cast("bigint"),
        "base_score": base_score,
        "score": base_score + sums["gain"],
    }
    return joined.withColumns(output_cols).drop(result_col)


def _smooth_ngrams(ngrams: DataFrame, lower_order: DataFrame, depth: int) -> DataFrame:
    """Smooth the n-grams at one depth by interpolating with the lower-order model.

    Each suffix matches at most one n-gram per vocabulary word; AQE handles the skewed join keys.
    """
    count = col("count")
    followers = col("followers")
    total = col("total")
    parents = lower_order.select(col("term").alias("suffix"), "probability", "left_out")
    ngrams = ngrams.withColumn("suffix", substring_index("term", " ", -depth))

    def interpolate(
        ngram_count: Column, followers: Column, total: Column, backoff_col: str
    ) -> Column:
        return (
            greatest(ngram_count - 1, lit(0)) + followers * col(backoff_col)
        ) / total

    held_out_prob = interpolate(
        count - 1, followers - (count == 1).cast("int"), total - 1, "left_out"
    )
    return store(ngrams.join(parents, "suffix").drop("suffix")).select(
        "term",
        "count",
        "total",
        "followers",
        ngram_context(depth).alias("context"),
        interpolate(count, followers, total, "probability").alias("probability"),
        held_out_prob.alias("left_out"),
        log10(1 + (count - 1) / (followers * col("probability"))).alias("lift"),
        (count / total * log10(held_out_prob / col("left_out"))).alias("divergence"),
    )


def _score_contexts(ngrams: DataFrame) -> DataFrame:
    """Return each context at one depth as `term`, with its `count`, escape `gain` and `divergence`.

    Continuations missing from `ngrams` are singletons, so each is an escape when held out.
    """
    followers = col("followers")
    total = col("total")
    singletons = total - F.sum("count")
    escapes = when(
        singletons > 0, singletons / total * log10((followers - 1) / (total - 1))
    )
    divergence = (F.sum("divergence") + escapes.otherwise(0)).alias("divergence")
    scored = ngrams.groupBy(col("context").alias("term"), total, followers).agg(
        divergence
    )
    gain = log10(followers / total).alias("gain")
    return scored.select("term", total.alias("count"), gain, "divergence")


def _prune_contexts(
    candidates: DataFrame, max_depth: int, min_divergence: float
) -> DataFrame:
    """Keep the candidates that reach `min_divergence`, along with their suffixes."""
    suffixes = array(*(substring_index("term", " ", -n - 2) for n in range(max_depth)))
    is_divergent = (col("divergence") >= min_divergence).eqNullSafe(True)
    divergent = candidates.filter(is_divergent)
    ancestor_terms = divergent.select(
        explode(F.slice(suffixes, 1, col("depth") - 1)).alias("term")
    )
    ancestors = candidates.filter(~is_divergent).join(
        ancestor_terms.distinct(), "term", "semi"
    )
    return _union([divergent, ancestors]).drop("divergence")


def _add_escape_gains(ngrams: DataFrame, states: DataFrame, order: int) -> DataFrame:
    """Add the escape gain of each state of this order to the n-gram with the same tokens."""
    tokens = substring_index("term", " ", order)
    escapes = states.select(tokens, "count", "gain").toDF("term", "total", "escape")
    gain = zeroifnull("gain") + zeroifnull("escape")
    joined = ngrams.join(escapes, "term", "full")
    merged = joined.withColumns({"count": greatest("count", "total"), "gain": gain})
    return merged.drop("total", "escape")


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _extract_words(texts: pa.Array) -> Terms:
    tokens = Tokens(texts)
    return Terms(*tokens.words(), tokens.owners)


def _extract_words_and_root(texts: pa.Array) -> Terms:
    """Extract all tokens, plus one occurrence of the root term per token."""
    words = _extract_words(texts)
    distinct_terms = pa.concat_arrays(
        [pa.array([_ROOT], pa.large_binary()), words.different]
    )
    term_indices = np.append(np.zeros_like(words.which), words.which + 1)
    return Terms(distinct_terms, term_indices, np.tile(words.owners, 2))
