"""Allow or block pages by URL using explicit rules, falling back to naive Bayes on the URL's words.

Word counts, segmentations and model weights are all DataFrames learned from the full dataset. Hot keys, such as
a host or word on a third of all pages, are handled by partial aggregation and Spark's skew join optimization.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    tanh,
    transform,
    translate,
    when,
)

from quayside.llm.segmentation import segment_names
from quayside.llm.selection import row_key
from quayside.operators.joins import unique_column_name, lookup_join
from quayside.scratch import materialize

# Words in a host name that mark adult, gambling, drug, advertising and abusive sites.
BLOCKED_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("malware", "phishing", "spam", "warez"),
)

_SMOOTHING = 0.1


@dataclass(frozen=True)
class UrlRule:
    """Rule that applies `verdict` (allow or block) to paths starting with `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    *,
    rules: Sequence[UrlRule] = (),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `words`, `block_probability`, `rule` and `verdict` to every row of `pages`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked
    when its probability exceeds `threshold`. The model is weakly supervised: URLs with one of the `blocked_words`
    in the host are positive examples, URLs with none anywhere are negative examples, and it learns which other
    words are associated with each class. `word_counts` is the unigram table used for word segmentation.

    A URL that is null or lacks `://` has an empty host and path. A URL without letters has probability 0.
    Duplicate URLs count once and get the same verdict. Long URLs are not truncated.
    """
    parsed = with_host_and_path(pages.drop("words", "block_probability"), url_column)
    url_key = row_key("host", "path")
    urls = materialize(
        parsed.select("host", "path").distinct().withColumn("url", url_key)
    )
    tokenized = materialize(_with_words(urls, word_counts, blocked_words))

    seed_words = lit(list(blocked_words)).cast("array<string>")
    label = when(arrays_overlap("host_words", seed_words), True).when(
        ~arrays_overlap("words", seed_words), False
    )
    prior, weights = _fit_naive_bayes(
        tokenized.select("words", label.alias("unwanted")).dropna()
    )
    weighted = lookup_join(
        tokenized.select("url", posexplode("words").alias("position", "word")),
        weights,
        "word",
        "left",
    )
    log_odds = prior + coalesce(F.sum("weight"), lit(0.0))
    join_key = unique_column_name(parsed, "_url")
    scores = weighted.groupBy(col("url").alias(join_key)).agg(
        _collect_in_order("word").alias("words"),
        F.round(0.5 + 0.5 * tanh(log_odds / 2), 9).alias("block_probability"),
    )

    probability = coalesce("block_probability", lit(0.0))
    rule = _longest_matching_rule(rules)
    model_verdict = when(probability > threshold, "block").otherwise("allow")
    return (
        lookup_join(parsed.withColumn(join_key, url_key), scores, join_key, "left")
        .withColumns(
            {"words": coalesce("words", array()), "block_probability": probability}
        )
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
        )
        .drop(join_key)
    )


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add the URL's `host` (ASCII-lowercased) and `path` (excluding the query and fragment)."""
    url, pattern = coalesce(url_column, lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.withColumns({"host": host, "path": regexp_extract(url, pattern, 2)})


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(str(rule)), rule.verdict == "block", rule.host),
        reverse=True,
    )
    match_exprs = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _with_words(
    urls: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Segment each `url` that contains letters into `words`, with those from the host also in `host_words`."""

    def extract_names(column: str) -> Column:
        # Letter sequences longer than the DNS label limit (63) are split into several names.
        runs = regexp_extract_all(lower(column), lit("[a-z]{1,63}"), 0)
        return transform(
            runs,
            lambda run: struct(
                run.alias("name"), lit(column == "host").alias("in_host")
            ),
        )

    names = urls.select(
        "url",
        posexplode(concat(extract_names("host"), extract_names("path"))).alias(
            "position", "run"
        ),
    )
    names = names.select("url", "position", "run.*")
    segmentations = materialize(segment_names(names, word_counts, known_words))
    return (
        names.join(segmentations, "name")
        .withColumn("host_words", when(col("in_host"), col("words")).otherwise(array()))
        .groupBy("url")
        .agg(
            flatten(_collect_in_order("words")).alias("words"),
            flatten(_collect_in_order("host_words")).alias("host_words"),
        )
    )


def _collect_in_order(column: str) -> Column:
    return array_sort(collect_list(struct("position", column)))[column]


def _fit_naive_bayes(examples: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log odds of `unwanted` and the log-likelihood ratio (`weight`) per `word` occurrence."""
    class_aggs = [
        count_if("unwanted").alias("bad"),
        count_if(~col("unwanted")).alias("good"),
    ]
    counts = materialize(
        examples.select("unwanted", explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_aggs)
    )
    num_bad_urls, num_good_urls = examples.agg(*class_aggs).first()
    if not (num_bad_urls and num_good_urls):
        return math.inf if num_bad_urls else -math.inf, counts.select(
            "word", lit(0.0).alias("weight")
        )
    num_bad_words, num_good_words, vocab_size = counts.agg(
        F.sum("bad"), F.sum("good"), count("*")
    ).first()

    def log_likelihood(column: str, total: int) -> Column:
        return log((col(column) + _SMOOTHING) / (total + _SMOOTHING * vocab_size))

    weight = log_likelihood("bad", num_bad_words) - log_likelihood(
        "good", num_good_words
    )
    return math.log(num_bad_urls / num_good_urls), counts.select(
        "word", weight.alias("weight")
    )
