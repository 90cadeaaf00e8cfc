"""Evaluate document quality by labelling lines as content or boilerplate, without a shuffle.

A conditional random field scores each line's features and the transitions between adjacent lines,
and Viterbi decoding finds the best labelling of the whole document. A short or unusual line inside
prose therefore counts as content, while a well-formed line inside a menu doesn't.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tabreg.llm.crf import LinearChainCRF, fit_crf
from tabreg.llm.spans import (
    byte_class,
    distinct,
    flatten,
    split_runs,
    sum_between,
    translate,
)
from tabreg.llm.texts import column, make_text_udf, text_or_empty, append_struct_fields

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 4000

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": 1.0,
    "log_words": 0.5,
    "is_short": -1.5,
    "ends_sentence": 1.0,
    "capital_share": -4.0,
    "digit_share": -2.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -4.0,
    "repeats_line": -2.0,
    "repeated_word_share": -2.0,
    "stutter_share": -6.0,
}
DEFAULT_LINE_MODEL = LinearChainCRF(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0, -1.5], [-1.5, 0]])
)

_WINDOW_WORDS = 5

# Training samples a segment of consecutive lines per document and concatenates them into chains.
_RUN_LINES = 6
_CHAIN_LINES = 16

# Byte classes to count. All other bytes fall into class 0.
_BYTE_KINDS = {
    "capital": rb"[A-Z]",
    "digit": rb"[0-9]",
    "symbol": rb"[#*$%&|<>]",
    "exclamation": rb"!",
    "continuation": rb"[\x80-\xBF]",
}
_KIND_OF_BYTE = bytes(
    flags.index(1) + 1 if any(flags) else 0
    for flags in zip(*map(byte_class, _BYTE_KINDS.values()))
)
_IS_LINE_BYTE = byte_class(rb"[^\n]")
_ENDS_SENTENCE = byte_class(rb"""[.?!"')]""")

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    text_col: str = "text",
    min_content_share: float = MIN_CONTENT_SHARE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: float = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Append document-level quality metrics and a `kept` flag. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (count of `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text
    - `content_lines`: whether each non-blank line is content
    - `content_share`: the fraction of `word_chars` in content lines, or 0 if there are no words
    - `base_failed`: the text has too few words or too many repeated words
    - `kept`: `base_failed` is false and `content_share` is at least `min_content_share`

    Null, empty and blank texts have no words and fail. Rows are evaluated independently.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        lines = _measure_lines(texts)
        is_content = model.decode(lines.features, lines.bounds)
        result = {
            name: sum_between(lines.counts[name], lines.bounds)
            for name in _COUNT_COLUMNS
        }
        content_chars = sum_between(
            lines.counts["word_chars"] * is_content, lines.bounds
        )
        content_share = content_chars / np.maximum(result["word_chars"], 1)
        is_repetitive = (
            100 * result["n_repeat_words"] > max_repeat_percent * result["n_words"]
        )
        base_failed = (result["n_words"] < min_words) | is_repetitive
        result |= {
            "content_lines": pa.ListArray.from_arrays(lines.bounds, is_content),
            "content_share": content_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
        }
        return pa.record_batch(result).to_struct_array()

    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    result_fields = "content_share double, base_failed boolean, kept boolean"
    quality_udf = make_text_udf(
        evaluate_batch, f"{count_fields}, content_lines array<boolean>, {result_fields}"
    )
    return append_struct_fields(docs, quality_udf(text_or_empty(text_col)))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF = DEFAULT_LINE_MODEL, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    wrapped = docs.select(column(text_col).alias("text"), struct("*").alias("row"))
    return evaluate_quality(wrapped, model).filter("kept").select("row.*")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LinearChainCRF:
    """Train on a sample of at most `max_documents` documents labelled 1 (good) or 0 (bad).

    Lines inherit their document's label. Short segments from different documents are concatenated
    so that the model also sees transitions between content and boilerplate. Documents are sampled
    by id hash. Null labels are ignored. Returns `DEFAULT_LINE_MODEL` if there are no lines.
    """
    id_hash = xxhash64("id")
    label = column(label_col)
    sample = (
        labels.filter(label.isNotNull())
        .select(column(id_col).alias("id"), label.cast("boolean").alias("good"))
        .orderBy(id_hash, "good")
        .limit(max_documents)
    )
    line_features_udf = make_text_udf(_line_features, "array<array<double>>")
    first_line = pmod(id_hash, greatest(size("lines") - _RUN_LINES + 1, lit(1))).cast(
        "int"
    )
    segment = F.slice("lines", first_line + 1, _RUN_LINES)
    segments = (
        docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast(sample), "id")
        .withColumn("lines", line_features_udf(col("text")))
        .select(id_hash.alias("draw"), "good", segment.alias("run"))
        .orderBy("draw", "good", "run")
        .limit(max_documents)
        .collect()
    )
    lines = np.array([[*line, row.good] for row in segments for line in row.run])
    if not len(lines):
        return DEFAULT_LINE_MODEL
    length = min(len(lines), _CHAIN_LINES)
    chains = lines[: len(lines) // length * length].reshape(-1, length, lines.shape[1])
    return fit_crf(
        chains[..., :-1].copy(), chains[..., -1].astype(int), DEFAULT_LINE_MODEL
    )


@dataclass(frozen=True)
class _Lines:
    """Counts and features of a chunk's non-blank lines. Text i's lines start at `bounds[i]`."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _line_features(texts: pa.Array) -> pa.Array:
    lines = _measure_lines(texts)
    row_offsets = np.arange(0, lines.features.size + 1, len(_PRIOR_WEIGHTS))
    feature_vectors = pa.ListArray.from_arrays(row_offsets, lines.features.ravel())
    return pa.ListArray.from_arrays(lines.bounds, feature_vectors)


def _measure_lines(texts: pa.Array) -> _Lines:
    lines = split_runs(texts, _IS_LINE_BYTE)
    words = split_runs(lines.values)
    non_blank = np.flatnonzero(words.counts())
    text_indices = lines.owners()[non_blank]
    n_words = words.counts()[non_blank]
    word_bounds = np.append(words.bounds[non_blank], len(words.values))
    sum_per_line = partial(sum_between, bounds=word_bounds)

    word_bytes, offsets = flatten(words.values)
    byte_bounds = offsets[word_bounds]
    n_classes = len(_BYTE_KINDS) + 1
    row_offsets = np.repeat(np.arange(len(non_blank)) * n_classes, np.diff(byte_bounds))
    histogram = np.bincount(
        row_offsets + translate(word_bytes, _KIND_OF_BYTE),
        minlength=len(non_blank) * n_classes,
    )
    class_counts = dict(zip(_BYTE_KINDS, histogram.reshape(-1, n_classes).T[1:]))
    n_chars = np.diff(byte_bounds) - class_counts["continuation"]

    is_duplicate = np.ones(len(non_blank), bool)
    line_keys = text_indices << 32 | distinct(lines.values)[1][non_blank]
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    word_ids = distinct(words.values)[1]
    n_repeat_words = sum_per_line(
        _in_repeated_window(word_ids, np.repeat(text_indices, n_words))
    )

    features = {
        "constant": np.ones(len(non_blank)),
        "log_words": np.log10(n_words),
        "is_short": n_words <= 3,
        "ends_sentence": translate(word_bytes[byte_bounds[1:] - 1], _ENDS_SENTENCE),
        "capital_share": class_counts["capital"] / np.maximum(n_chars, 1),
        "digit_share": class_counts["digit"] / np.maximum(n_chars, 1),
        "symbols_per_word": np.minimum(class_counts["symbol"] / n_words, 1),
        "exclamations_per_word": np.minimum(class_counts["exclamation"] / n_words, 1),
        "repeats_line": is_duplicate,
        "repeated_word_share": n_repeat_words / n_words,
        "stutter_share": _count_consecutive_repeats(word_ids, word_bounds) / n_words,
    }
    counts = dict(
        zip(
            _COUNT_COLUMNS,
            (n_words, n_chars, class_counts["symbol"], is_duplicate, n_repeat_words),
        )
    )
    feature_matrix = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
    return _Lines(np.searchsorted(non_blank, lines.bounds), counts, feature_matrix)


def _count_consecutive_repeats(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each line that equal the preceding word."""
    is_repeat = np.diff(word_ids, prepend=-1) == 0
    is_repeat[bounds[:-1]] = False
    return sum_between(is_repeat, bounds)


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text."""
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(text_indices[last_offset:] == text_indices[:-last_offset])
    # Extend each window's prefix one word at a time, pruning windows once their prefix is unique.
    prefix_ids = text_indices[starts]
    for offset in range(_WINDOW_WORDS):
        prefix_ids = distinct(prefix_ids << 32 | word_ids[starts + offset])[1].astype(
            np.int64
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
