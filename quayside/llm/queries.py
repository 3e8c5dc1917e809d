"""Corpus operators configured with production settings. Each query takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from quayside.llm.decontamination import find_contamination
from quayside.llm.exact_dedup import find_exact_duplicates, normalise_text
from quayside.llm.licenses import scan_licenses
from quayside.llm.line_dedup import remove_boilerplate
from quayside.llm.near_dedup import SimilarityConfig, find_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.pii import PiiModel
from quayside.llm.pii_candidates import RULE_KINDS
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.quality import QualityModel
from quayside.llm.segmentation import count_words
from quayside.llm.sharding import assign_shards
from quayside.llm.tokens import tokenizer_file
from quayside.llm.url_filter import UrlRule, classify_urls
from quayside.sources.inputs import read_input

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, after normalising whitespace."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(normalise_text("text"), 256)
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for model evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = QualityModel.train(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    return remove_boilerplate(
        read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Names are segmented using word counts from the page text."""
    pages = read_input(spark, data_dir, "pages")
    word_counts = count_words(
        pages.select(regexp_replace("html", r"<[^<>]*+>|&#?\w++;", " ").alias("text"))
    )
    classified_df = classify_urls(
        pages.select("page_id", "url"), word_counts, rules=URL_RULES
    )
    words = array_join("words", " ").alias("words")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", words
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and declarations in each document, and report the most restrictive terms."""
    return scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verbatim word overlap with the benchmark and a digest of the matched item ids."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    item_ids = array_distinct("matches.item_id")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    redacted_df = PiiModel.train(generate_synthetic_examples(spark)).redact(
        _read_documents(spark, data_dir)
    )
    return redacted_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return assign_shards(docs, 8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file(TOKENIZER),
        end_id=END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def expected_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. Only available for queries expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")
