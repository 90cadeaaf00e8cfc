"""Jobs that run each operator on a directory of tables with production settings and compact output.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality) and `pages` (page_id, url,
html). Tokenizer files are read from `tokenizer_dir`, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
)

from tabreg.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    packing,
    quality,
    simhash,
    suffix_tree,
    token_counts,
    url_filter,
)
from tabreg.llm.crf import LinearChainCRF
from tabreg.llm.license_templates import PHRASES
from tabreg.llm.segmentation import build_lexicon
from tabreg.llm.texts import text_or_empty
from tabreg.llm.url_filter import ALLOW, BLOCK, Rule
from tabreg.llm.vocabulary import load_vocabulary, tokenizer_path
from tabreg.sources import files
from tabreg.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and bytes."""
    vocabulary = load_vocabulary(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        bpe.count_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its ids."""
    vocabulary = load_vocabulary(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = packing.encode_and_split(docs, vocabulary)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return one row per piece with its position."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top score. The base columns cover only plain phrases."""
    phrase_names = [phrase.name for phrase in PHRASES]
    phrase_matches = F.filter(
        "matches", lambda match: match["template"].isin(phrase_names)
    )
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", phrase_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        licenses.format_labels(col("base")).alias("base_labels"),
        licenses.format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line; return each document's text and removal count."""
    return line_dedup.dedup_lines(_read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = sha2(exact_dedup.remove_whitespace(text_or_empty("text")), 256)
    docs = _read_documents(spark, data_dir).withColumn("text_sha256", digest)
    marked = exact_dedup.mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    grouped = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    vocabulary = load_vocabulary(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    docs = _read_documents(spark, data_dir).withColumn("n_bytes", n_bytes)
    return token_counts.count_tokens(docs, vocabulary).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def line_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Fit the line model on a bounded labelled sample, or return the default if no labels exist."""
    if not files.glob(spark, str(data_dir), "labels.parquet"):
        return quality.DEFAULT_LINE_MODEL
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_line_model(_read_documents(spark, data_dir), labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and `kept` flag."""
    evaluated = quality.evaluate_quality(
        _read_documents(spark, data_dir), line_model(spark, data_dir)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, segmenting hosts with a lexicon built from the pages."""
    pages = read_table(spark, data_dir, "pages")
    page_text = regexp_replace("html", "<[^<>]*>", " ")
    lexicon = build_lexicon(pages, page_text, url_filter.SUSPECT_WORDS)
    classified = url_filter.filter_urls(
        pages.select("page_id", "url"), lexicon, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "log_odds")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model trained on about six sevenths of them."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~col("held_out")))
    train_tokens = lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
