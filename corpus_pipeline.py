"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve their input columns, including extra ones, and empty input
produces empty output. See each stage's operator for how it handles nulls, long texts, ties and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.line_dedup import remove_boilerplate
from quayside.llm.near_dedup import drop_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.quality import QualityModel
from quayside.llm.queries import END_OF_DOCUMENT, TOKENIZER
from quayside.llm.stages import run_stages
from quayside.llm.tokens import tokenizer_file
from quayside.operators.joins import unique_column_name
from quayside.scratch import create_scratch_dir
from quayside.session import build_session
from quayside.sources.inputs import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on the labelled documents in `sf_dir`. Null text is scored as empty."""
    model = QualityModel.train(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels")
    )
    return model.accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute `n_chars` and drop boilerplate-only documents."""
    removed_col = unique_column_name(docs, "_removed")
    cleaned = remove_boilerplate(docs, count_column=removed_col)
    cleaned = cleaned.filter((col(removed_col) == 0) | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(col(removed_col) > 0, length).otherwise(col("n_chars"))
        )
    return cleaned.drop(removed_col)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token `ids` and sequence position.

    Null and empty texts produce a single end-of-document token.
    """
    chunks = pack_documents(docs, tokenizer_file(TOKENIZER), end_id=END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to shared storage to limit recomputation on executor loss."""
    return run_stages(spark, STAGES, sf_dir, create_scratch_dir(spark))["packing"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's result, so that a stopped run can resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    results = run_stages(
        spark, STAGES, args.tables, args.work or create_scratch_dir(spark)
    )
    results["packing"].write.parquet(args.output)
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
