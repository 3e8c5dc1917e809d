import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from quayside.llm.quality import QualityModel
from quayside.llm.queries import quality_scores
from quayside.sources.inputs import read_input
from tests.comparison import assert_rows
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_numbered_documents,
    generate_text,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import column, get_executed_plan, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text with all caps, symbol noise or a repeated word."""
    words = generate_text(seed, 40 + seed % 50).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_low_quality_text(seed)
            if seed % 4 == 0
            else generate_text(seed, 40 + seed % 50)
        )
        for seed in range(240)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(240)] + [
        (None, 0),
        (1, None),
        (0, 1),
    ]
    return QualityModel.train(
        make_numbered_documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, labels),
        max_examples=200,
    )


def test_high_recall_per_class_on_held_out_documents(spark, medium_tables):
    labelled_df = quality_scores(spark, medium_tables).join(
        read_input(spark, medium_tables, "labels"), "doc_id"
    )
    recall_df = (
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality)) AS recall"))
    )
    recalls = column(recall_df, "recall")
    assert len(recalls) == 2 and min(recalls) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    def read_rows(table_name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{small_tables}/{table_name}.parquet").to_pylist()
        ]

    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 4 == 2))
        for doc_id, label, _ in read_rows("labels")
    ]
    modified_dir = write_corpus(
        tmp_path, documents=read_rows("documents"), labels=flipped_labels
    )
    assert_rows(
        quality_scores(spark, modified_dir),
        quality_scores(spark, small_tables).collect(),
    )


def test_scores_each_edge_case_row_on_its_full_text(spark, model):
    clean_text, trailing_spam_text = (
        generate_text("new", 60),
        generate_text("new", 2_000) + " ### spam" * 200_000,
    )
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, generate_low_quality_text(1001)),
        (3, trailing_spam_text),
        (4, None),
        (5, ""),
    ]
    scored_df = model.score(with_clashing_columns(documents(spark, rows)))
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scored_df.count() == len(rows)
    assert scores[1] == scores[None] > 0.7 > max(scores[2], scores[3])
    assert 0 <= scores[4] == scores[5] <= 1
    assert get_preserved_columns(scored_df) == set(CLASHING_NAMES) - {"score"}


def test_quality_filter_evaluates_udf_once(spark, model):
    accepted_df = model.accepted(
        make_numbered_documents(
            spark, [generate_text("new", 60), generate_low_quality_text(1002)]
        )
    )
    assert (accepted_df.columns, column(accepted_df, "doc_id")) == (
        ["doc_id", "text"],
        [0],
    )
    assert (
        get_executed_plan(accepted_df)
        .partition("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_feature_contributions_reproduce_score(spark, model):
    text = generate_low_quality_text(1003)
    log_odds = model.tables.intercept + sum(model.explain(text).values())
    assert model.score(
        make_numbered_documents(spark, [text])
    ).first().score == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_numbered_documents(spark, ["some text", None])
    assert column(
        QualityModel.train(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs),
        "score",
    ) == [score, score]
