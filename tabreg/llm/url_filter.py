"""Allow or block pages by URL, using explicit rules and falling back to a classifier.

Hostnames are segmented into words and scored, along with the words in the path, by a multinomial
naive Bayes model. The model stays in a DataFrame, so its vocabulary size is unbounded.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tabreg.llm.segmentation import extract_names, segment_names
from tabreg.llm.staging import stage
from tabreg.llm.texts import (
    lower_ascii,
    text_or_empty,
    unique_column_name,
    append_struct_fields,
)
from tabreg.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of gambling, adult, pharmacy spam and advertising sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths with prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.org/news/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model: a URL's log odds of blocking are `prior` plus each `token`'s `weight`."""

    prior: float
    weights: DataFrame


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`."""
    return lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def tokenize_urls(
    pages: DataFrame, lexicon: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Materialize each distinct `host` and `path` with its `tokens`.

    Tokens are the segmented host words, then the path's runs of letters, each with a `/` prefix.
    """
    url = text_or_empty(url_col)
    urls = stage(
        pages.select(
            extract_host(url).alias("host"), extract_path(url).alias("path")
        ).distinct()
    )
    host_counts = stage(urls.groupBy("host").count())
    names = host_counts.select(
        "host", posexplode(extract_names(col("host"))).alias("place", "name")
    )
    ordered_words = sort_array(collect_list(struct("place", "words")))["words"]
    host_words = stage(
        salted_join(names, segment_names(names, lexicon), ["name"], col("host"))
        .groupBy("host")
        .agg(flatten(ordered_words).alias("words"))
    )
    path_words = transform(
        extract_names(col("path")), lambda word: concat(lit("/"), word)
    )
    tokens = concat(coalesce("words", array()), path_words)
    joined = salted_join(urls, host_words, ["host"], col("path"), "left", host_counts)
    return stage(joined.select("host", "path", tokens.alias("tokens")))


def label_by_keywords(
    urls: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Label tokenized URLs as `blocked` if any host token is in `keywords`.

    A model fitted on these labels also learns the words that co-occur with the keywords.
    """
    return urls.withColumn(
        "blocked", exists("tokens", lambda token: token.isin(*keywords))
    )


def fit_url_model(labelled: DataFrame, smoothing: float = 0.01) -> UrlModel:
    """Fit a naive Bayes model that predicts `blocked` from `tokens`, ignoring null labels.

    Each class is interpolated with the pooled distribution by `smoothing`, so rare tokens aren't
    biased toward the minority class. With fewer than two classes, all token weights are zero.
    """
    labelled = labelled.filter(isnotnull("blocked"))
    blocked = col("blocked")
    allowed = ~col("blocked")
    n_tokens = size("tokens")
    n_blocked_urls, n_allowed_urls, n_blocked_tokens, n_allowed_tokens = (
        labelled.select(
            count_if(blocked),
            count_if(allowed),
            coalesce(F.sum(when(blocked, n_tokens)), lit(0)),
            coalesce(F.sum(when(allowed, n_tokens)), lit(0)),
        ).first()
    )

    def likelihood(in_class: Column, n_class_tokens: int) -> Column:
        pooled_prob = count("*") / (n_blocked_tokens + n_allowed_tokens)
        class_prob = (
            count_if(in_class) / n_class_tokens if n_class_tokens else pooled_prob
        )
        return (1 - smoothing) * class_prob + smoothing * pooled_prob

    weight = log(
        likelihood(blocked, n_blocked_tokens) / likelihood(allowed, n_allowed_tokens)
    )
    tokens = labelled.select("blocked", explode("tokens").alias("token"))
    weights = stage(tokens.groupBy("token").agg(weight.alias("weight")))
    return UrlModel(math.log((n_blocked_urls + 1) / (n_allowed_urls + 1)), weights)


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `log_odds` of blocking each tokenized `host` and `path`, ignoring unseen tokens."""
    tokens = urls.select("host", "path", explode("tokens").alias("token"))
    weighted = salted_join(tokens, model.weights, ["token"], struct("host", "path"))
    priors = urls.select("host", "path", lit(model.prior).alias("weight"))
    # Round so that floating-point summation order doesn't decide ties.
    log_odds = F.round(F.sum("weight"), 9).alias("log_odds")
    return (
        priors.unionByName(weighted.drop("token")).groupBy("host", "path").agg(log_odds)
    )


def filter_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: Sequence[Rule] = (),
    model: UrlModel | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Append each page's `host`, `path`, matching `rule`, `log_odds` of blocking and `verdict`.

    The longest matching rule applies, with ties going to the first listed. If none matches, a page
    is blocked when its log odds are positive. If no model is given, one is fitted on these pages
    with labels from `label_by_keywords`. A URL that is null or lacks `://` gets an empty host and
    path and is scored by the prior alone. Duplicate rows all get the same verdict.
    """
    urls = tokenize_urls(pages, lexicon, url_col)
    scores = score_urls(urls, model or fit_url_model(label_by_keywords(urls)))

    url = text_or_empty(url_col)
    log_odds = col("log_odds")
    rows = pages.select(struct("*"), extract_host(url), extract_path(url)).toDF(
        "row", "host", "path"
    )
    scored = salted_join(rows, scores, ["host", "path"], spark_partition_id())
    rule = _longest_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(log_odds > 0, BLOCK).otherwise(ALLOW))
    result = struct(
        "host", "path", rule["name"].alias("rule"), log_odds, verdict.alias("verdict")
    )
    result_col = unique_column_name(pages, "_verdict")
    return append_struct_fields(
        scored.select("row.*", result.alias(result_col)), col(result_col)
    ).drop(result_col)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))
