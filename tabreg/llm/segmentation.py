"""Segment concatenated names such as `cheappills` into words, using Viterbi over a unigram model.

The lexicon can be any size: it stays a DataFrame, joined to the substrings of each distinct name.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    when,
)

from tabreg.llm.staging import stage
from tabreg.operators.skew import salted_join
from tabreg.runtime import local_frame

# Maximum length of a DNS label. Longer runs of letters are split into multiple names.
_MAX_NAME_LENGTH = 63

# An out-of-vocabulary word gets this probability, times that of drawing its letters uniformly.
_UNKNOWN_WORD_PROBABILITY = 1e-6
_ALPHABET_SIZE = 26

# Minimum probability of a caller-supplied seed word.
_SEED_WORD_PROBABILITY = 1e-4


def extract_names(text: Column) -> Column:
    """Extract the lowercased runs of letters from a text."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{_MAX_NAME_LENGTH}}}"), 0)


def build_lexicon(
    docs: DataFrame, text: Column, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Return each `word` in the corpus or `seed_words` with its natural `log_probability`."""
    counts = stage(
        docs.select(explode(extract_names(text)).alias("word")).groupBy("word").count()
    )
    corpus_probs = counts.select(
        "word", col("count") / counts.agg(F.sum("count")).scalar()
    )
    rows = [(word, _SEED_WORD_PROBABILITY) for word in seed_words]
    words = local_frame(docs.sparkSession, rows, "word string, share double").union(
        corpus_probs
    )
    return words.groupBy("word").agg(log(F.max("share")).alias("log_probability"))


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct `name` with its most probable segmentation as `words`."""

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, word_log_probs: pa.Array) -> pa.Array:
        lexicons = map(dict, word_log_probs.to_pylist())
        return pa.array(
            map(segment, names.to_pylist(), lexicons), pa.list_(pa.string())
        )

    substrings = """explode(array_distinct(flatten(transform(
        sequence(1, length(name)),
        first -> transform(sequence(1, length(name) - first + 1), n -> substring(name, first, n))
    )))) AS word"""
    candidates = stage(names.select("name").distinct()).selectExpr("name", substrings)
    joined = salted_join(candidates, lexicon, ["word"], col("name"), "left")
    entry = when(isnotnull("log_probability"), struct("word", "log_probability"))
    matches = joined.groupBy("name").agg(
        map_from_entries(collect_list(entry)).alias("known")
    )
    return matches.select("name", segment_batch("name", "known").alias("words"))


def segment(name: str, log_probabilities: Mapping[str, float]) -> list[str]:
    """Return the most probable segmentation of `name`. Ties favor the longer last word."""

    def score_word(word: str) -> float:
        oov_score = math.log(_UNKNOWN_WORD_PROBABILITY) - len(word) * math.log(
            _ALPHABET_SIZE
        )
        return max(log_probabilities.get(word, oov_score), oov_score)

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        scores = [best[start][0] + score_word(name[start:end]) for start in range(end)]
        start = scores.index(max(scores))
        best.append((scores[start], [*best[start][1], name[start:end]]))
    return best[-1][1]
