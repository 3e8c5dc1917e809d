import corpus_pipeline
from quayside.scratch import materialize
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    CLASHING_NAMES,
    replace_words,
    generate_text,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import column


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    footer = generate_text("footer", 8)
    # Documents with doc_id >= 100 contain synthetic low-quality text.
    texts = {
        doc_id: generate_text(doc_id, 80) + f"\n{footer}" * (doc_id < 10)
        for doc_id in range(40)
    }
    texts |= {
        doc_id: "### ".join(generate_text(doc_id, 80).split())
        for doc_id in range(100, 115)
    }
    texts |= {
        50: replace_words(generate_text(0, 80), 79),
        51: generate_text(20, 80),
        52: f"{generate_text(52, 60)} {benchmark_text}",
        53: footer,
    }
    texts |= dict.fromkeys(range(60, 68), generate_text(30, 80))
    input_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id % 5],
        benchmark=[(1, benchmark_text)],
    )
    docs, removed_ids = read_input(spark, input_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        docs, removed_ids[name] = output_df, set(column(docs, "doc_id")) - set(
            column(output_df, "doc_id")
        )
    assert removed_ids.pop("quality") == set(range(100, 115))
    assert removed_ids == {
        "line_dedup": {53},
        "near_dedup": {50, 51, *range(60, 68)},
        "decontamination": {52},
    }
    assert all(
        row.text == generate_text(row.doc_id, 80) and row.n_chars == len(row.text)
        for row in docs.collect()
    )
    assert set(column(corpus_pipeline.run(spark, input_dir), "doc_id")) == set(
        range(40)
    )


def test_every_stage_handles_nulls_duplicate_rows_and_extra_columns(spark, odd_corpus):
    docs = read_input(spark, odd_corpus, "documents")
    docs = with_clashing_columns(docs.union(docs.replace({-20: None}, subset="doc_id")))
    *filtered_dfs, packed_df = run_concurrently(
        spark,
        lambda stage: materialize(stage[1](spark, docs, odd_corpus)),
        corpus_pipeline.STAGES,
    )
    for result_df in filtered_dfs:
        assert result_df.dtypes == docs.dtypes
        assert {None, -21} <= set(column(result_df, "doc_id"))
        assert get_preserved_columns(result_df) == set(CLASHING_NAMES)
    assert packed_df.filter("start = 0").count() == docs.count()


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_cli_reuses_work_dir_and_reports_stage_row_counts(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    input_dir = write_corpus(
        tmp_path,
        documents=[(1, generate_text(1, 20)), (2, generate_text(2, 20))],
        benchmark=[(1, generate_text(2, 20))],
    )
    for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        corpus_pipeline.main([input_dir, output_dir, "--work", str(tmp_path / "work")])
        assert column(spark.read.parquet(output_dir), "doc_id") == [1]
        assert capsys.readouterr().out == "decontamination: 1 rows\npacking: 1 rows\n"
    assert len(list((tmp_path / "work").glob("packing-*"))) == 1
