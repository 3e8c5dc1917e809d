import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from quayside.llm.stages import run_stages
from tests.llm.conftest import write_corpus
from tests.rows import column


def make_append_stage(suffix):
    return lambda spark, docs, input_dir: docs.withColumn(
        "text", concat("text", suffix)
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    input_dir = write_corpus(tmp_path, documents=[(1, "x")])
    work_dir = str(tmp_path / "work [1]")
    failing_stages = [
        ("first", make_append_stage(lit("a"))),
        ("second", make_append_stage(raise_error("stopped"))),
    ]
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, failing_stages, input_dir, work_dir)
    retry_stages = [
        ("first", make_append_stage(raise_error("run twice"))),
        ("second", make_append_stage(lit("b"))),
    ]
    results = run_stages(spark, retry_stages, f"{input_dir}/", work_dir)
    assert {name: column(df, "text") for name, df in results.items()} == {
        "first": ["xa"],
        "second": ["xab"],
    }


def test_rejects_checkpoints_from_different_input(
    spark, tmp_path, odd_corpus, empty_corpus
):
    stages = [
        ("first", make_append_stage(lit("a"))),
        ("second", make_append_stage(lit("b"))),
    ]
    assert run_stages(spark, stages, empty_corpus, str(tmp_path))["second"].isEmpty()
    with pytest.raises(ValueError, match="stage first .* was run on"):
        run_stages(spark, stages, odd_corpus, str(tmp_path))
    with pytest.raises(ValueError, match="stage second .* was run on"):
        run_stages(spark, stages[1:], empty_corpus, str(tmp_path))
