"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Each line is treated as a set of words, sorted in a corpus-wide order with rare words first. Two
lines can only reach the threshold if their prefixes share a word (prefix filter), enough words
remain from that position on (positional filter), and their sizes are similar (length filter).
Candidate pairs are then verified against the actual words. Truncated hashes and approximate counts
are only used to generate candidates: they can affect run time, but not the result. Everything uses
the DataFrame API; no Python runs on executors.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tabreg.llm.line_sketches import (
    min_token_for_count,
    has_words,
    hash_words,
    sketch_lines,
    split_on_whitespace,
)
from tabreg.llm.staging import settings, spooled, stage
from tabreg.llm.texts import (
    column,
    document_key,
    join_document_results,
    text_or_empty,
    unique_column_name,
)
from tabreg.operators.skew import SALT, salt_hot_keys, salted_join
from tabreg.runtime import broadcast_if_small

THRESHOLD = 0.8

# A group of lines sharing two rare words counts as large at this size. Large groups are split into
# subgroups, each with one representative line.
_LARGE_GROUP_LINES = 128
_NUM_SUBGROUPS = 4

# Lines are only joined within a size class. Size classes grow geometrically by this ratio.
_SIZE_CLASS_RATIO = 1.5

# The bucket key is a hash of the token and size class. Collisions only add extra candidates.
_BUCKET_BITS = 40

# Sketches are arrays of hashes, so dictionary encoding and per-element groups only add overhead.
_PLAIN_PARQUET_CONF = {
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.writeLegacyFormat": "true",
}

# Let AQE use a shuffled hash join for postings, avoiding a sort, if all partitions fit this limit.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_POSITION_COLUMNS = ("doc", "line_no")
_SKETCH_COLUMNS = ("line", "size", "parity", "half_parity")


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer overlap, prefix and size bounds for a Jaccard threshold of `above / below`."""

    above: int
    below: int

    def overlap_suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether `overlap` meets the threshold for sets whose sizes total `size_sum`."""
        weighted = overlap.cast("bigint") * (self.above + self.below)
        return weighted >= size_sum.cast("bigint") * self.above

    def probe_length(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared word with any similar set."""
        return (
            size - ceil(size.cast("bigint") * self.above / self.below).cast("int") + 1
        )

    def index_length(self, size: Column) -> Column:
        """Return the shorter prefix length needed for similar sets of equal or greater size."""
        overlap = size.cast("bigint") * 2 * self.above / (self.above + self.below)
        return size - ceil(overlap).cast("int") + 1

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a similar set."""
        return size - self.probe_length(size) + 1

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a similar set that shares at most `overlap` words."""
        return (
            floor(overlap.cast("bigint") * (self.above + self.below) / self.above)
            - size
        )


def dedup_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that match an earlier line anywhere in the corpus.

    Lines are split on line feeds and words on ASCII whitespace; matching is case-sensitive. Two
    lines match if the Jaccard similarity of their word sets is at least `threshold`. Lines are
    ordered by document id (nulls first), then by line number. An earlier line counts as a match
    even if it is itself removed. Blank lines are always kept.

    Returns every row with its deduplicated text, `n_lines` (non-blank lines before deduplication)
    and `n_removed`. A null text stays null. Rows with the same id and text are treated as one
    document and get the same result.

    Lines with the same SHA-256 are treated as identical, as are words within a line with the same
    XXH64.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    fraction = Fraction(threshold).limit_denominator(10**6)
    jaccard = _JaccardBounds(*fraction.as_integer_ratio())
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("doc"), text_or_empty(text_col).alias("text"))

    lines = _distinct_lines(texts, jaccard)
    group_matches = stage(
        _verified(_representative_pairs(lines, jaccard), lines, texts, jaccard)
    )
    prefix_matches = _verified(
        _prefix_pairs(lines, group_matches, jaccard), lines, texts, jaccard
    )
    retained = _unmatched_line_numbers(lines, group_matches.union(prefix_matches))
    joined, result_col = join_document_results(
        docs, key, stage(retained).hint("shuffle_hash"), "left"
    )
    line_nos = coalesce(col(result_col)["line_nos"], array())
    return _rebuild_texts(joined, line_nos, text_col).drop(result_col)


def _distinct_lines(texts: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Stage the first occurrence of each distinct line with its sketch and an ordered `line` id."""
    lines = (
        texts.select("doc", posexplode(split("text", "\n")).alias("line_no", "text"))
        .filter(has_words(col("text")))
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    with spooled(hash_words(lines)) as hashed, settings(
        texts.sparkSession, _PLAIN_PARQUET_CONF
    ):
        return stage(
            sketch_lines(hashed, jaccard.probe_length)
            .groupBy("digest")
            .agg(F.min(struct("doc", "line_no", "sketch")).alias("first"))
            .select("first.doc", "first.line_no", "first.sketch.*")
            .orderBy("doc.id", "doc.variant", "line_no")
            .withColumn("line", monotonically_increasing_id())
        )


def _with_other_prefix(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in names})


def _may_match(jaccard: _JaccardBounds, *overlap_bounds: str) -> Column:
    """Return whether a candidate pair passes the parity filter and the given overlap bounds."""
    size_sum = col("size") + col("other_size")
    half_xor = "coalesce(half_parity ^ other_half_parity, 0L)"
    distance = expr(
        f"bit_count({half_xor}) + bit_count(parity ^ other_parity ^ {half_xor})"
    )
    return jaccard.overlap_suffices(
        least(shiftright(size_sum - distance, 1), *overlap_bounds), size_sum
    )


def _representative_pairs(lines: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Pair each line in a large group with its subgroup's representative (the earliest line).

    One earlier match is enough to remove a line. This pass finds one for most lines in a large
    near-duplicate group using a few pairs per line, avoiding a quadratic blowup in the prefix join.
    """
    prefix = F.slice("prefix", 1, jaccard.index_length(col("size")))
    group_key = col("token"), get("prefix", col("position") + 1)
    subgroup_key = xxhash64(
        *group_key, pmod(F.hash("line", "token"), lit(_NUM_SUBGROUPS))
    )
    members = (
        lines.select(
            *_SKETCH_COLUMNS, "prefix", posexplode(prefix).alias("position", "token")
        )
        .filter(col("token") >= min_token_for_count(_LARGE_GROUP_LINES))
        .select(*_SKETCH_COLUMNS, subgroup_key.alias("team"))
    )
    representatives = stage(
        members.groupBy("team")
        .agg(
            count("*").alias("count"),
            *(min_by(c, "line").alias(c) for c in _SKETCH_COLUMNS),
        )
        .filter(col("count") >= _LARGE_GROUP_LINES // _NUM_SUBGROUPS)
    )
    other_lines = _with_other_prefix(representatives, *_SKETCH_COLUMNS)
    return (
        salted_join(members, other_lines, ["team"], col("line"), counts=representatives)
        .filter(
            (col("other_line") < col("line"))
            & _may_match(jaccard, "size", "other_size")
        )
        .select("line", "other_line")
    )


def _prefix_pairs(
    lines: DataFrame, matched: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return all candidate pairs that pass the filters and whose later `line` is still unmatched.

    Between two unmatched lines, the larger probes for the smaller, so only the shorter prefix needs
    indexing. Already matched lines never probe and are indexed for candidates of any size.
    """
    size, is_matched = col("size"), col("settled")
    lines = lines.join(
        matched.selectExpr("line", "true AS settled"), "line", "left"
    ).fillna(False)

    def build_postings(df: DataFrame, prefix_length: Column) -> DataFrame:
        tokens = posexplode(F.slice("prefix", 1, prefix_length)).alias(
            "position", "token"
        )
        postings = df.select(*_SKETCH_COLUMNS, "settled", tokens).filter(
            col("token") >= min_token_for_count(2)
        )
        return postings.withColumn("words_left", size - col("position"))

    def to_size_class(n_words: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, n_words))

    def get_shuffle_columns(size_class: Column) -> list[Column | str]:
        """Return the posting columns, keeping high-entropy bytes together for better compression."""
        bucket = shiftleft(xxhash64("token", size_class), 64 - _BUCKET_BITS).alias(
            "bucket"
        )
        return ["size", "words_left", "half_parity", bucket, "parity", "line"]

    unmatched = lines.filter(~is_matched)
    probes = build_postings(unmatched, jaccard.probe_length(size)).select(
        *get_shuffle_columns(to_size_class(size))
    )
    index_len = when(is_matched, jaccard.probe_length(size)).otherwise(
        jaccard.index_length(size)
    )
    min_size = when(is_matched, jaccard.smallest_partner(size)).otherwise(size)
    max_size = jaccard.largest_partner(size, col("words_left"))
    index = (
        build_postings(lines, index_len)
        .withColumn(
            "size_class",
            explode(sequence(to_size_class(min_size), to_size_class(max_size))),
        )
        .select("settled", *get_shuffle_columns(col("size_class")))
    )
    is_ordered = expr(
        "IF(settled OR other_size = size, other_line < line, other_size < size)"
    )
    return (
        probes.join(_with_other_prefix(index, *_SKETCH_COLUMNS, "words_left"), "bucket")
        .filter(is_ordered & _may_match(jaccard, "words_left", "other_words_left"))
        .selectExpr(
            "greatest(line, other_line) AS line",
            "least(line, other_line) AS other_line",
        )
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return each matched `line` with its position."""
    with settings(pairs.sparkSession, _HASH_JOIN_CONF):
        pairs = stage(pairs.distinct())
    fetched = stage(_fetch_lines(pairs, lines, texts))
    other_lines = _with_other_prefix(
        fetched.drop(*_POSITION_COLUMNS), "line", "size", "text"
    )
    candidates = salted_join(pairs, other_lines, ["other_line"], col("line"))
    counts = pairs.groupBy("line").count()
    candidates, salted = salt_hot_keys(
        candidates, fetched, ["line"], col("other_line"), counts
    )
    shared = array_intersect(
        *(split_on_whitespace(col(name)) for name in ("text", "other_text"))
    )
    overlap = F.size(array_remove(shared, ""))
    is_similar = jaccard.overlap_suffices(overlap, col("size") + col("other_size"))
    # A semi-join stops at a line's first match.
    keys_match = expr(f"own.line = partner.line AND own.{SALT} = partner.{SALT}")
    matched = salted.alias("own").join(
        candidates.alias("partner"), keys_match & is_similar, "left_semi"
    )
    return matched.select("line", *_POSITION_COLUMNS).distinct()


def _fetch_lines(pairs: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the position, `size` and `text` of each `line` that appears in a pair."""
    line_ids = pairs.select(
        explode(array("line", "other_line")).alias("line")
    ).distinct()
    lines_by_doc = (
        lines.join(broadcast_if_small(line_ids), "line", "left_semi")
        .groupBy("doc")
        .agg(collect_list(struct("line", "size", "line_no")).alias("wanted"))
    )
    return (
        texts.join(broadcast_if_small(lines_by_doc), "doc")
        .select("doc", split("text", "\n").alias("lines"), "wanted")
        .select("doc", "lines", inline("wanted"))
        .select(
            "line",
            *_POSITION_COLUMNS,
            "size",
            col("lines")[col("line_no")].alias("text"),
        )
        .distinct()
    )


def _unmatched_line_numbers(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the `line_nos` to keep for each `doc`.

    A document's lines are co-located, so partial aggregation shuffles them as a single row.
    """
    combined = lines.selectExpr("doc", "line_no", "int(NULL) AS matched").union(
        matched.selectExpr("doc", "int(NULL)", "line_no")
    )
    retained = array_except(collect_list("line_no"), collect_list("matched"))
    return combined.groupBy("doc").agg(retained.alias("line_nos"))


def _rebuild_texts(docs: DataFrame, line_nos: Column, text_col: str) -> DataFrame:
    """Rebuild each text from the lines in `line_nos` plus any blank lines."""
    lines = unique_column_name(docs, "_lines")
    blanks = unique_column_name(docs, "_blank")
    blank_line_nos = transform(lines, lambda line, i: when(~has_words(line), i))
    retained = transform(sort_array(concat(line_nos, blanks)), lambda i: col(lines)[i])
    n_lines = (F.size(lines) - F.size(blanks)).cast("bigint")
    output_columns = {
        text_col: when(column(text_col).isNotNull(), array_join(retained, "\n")),
        "n_lines": n_lines,
        "n_removed": n_lines - F.size(line_nos),
    }
    return (
        docs.withColumn(lines, split(text_or_empty(text_col), "\n"))
        .withColumn(blanks, array_compact(blank_line_nos))
        .withColumns(output_columns)
        .drop(lines, blanks)
    )
