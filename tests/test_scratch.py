from pathlib import Path

import pytest

from quayside.jobs.load import load_batch
from quayside.plans.shop import ORDERS
from quayside.scratch import materialize, scratch_scope
from quayside.session import run_concurrently
from quayside.sources.storage import Storage
from tests.rows import make_df, order


@pytest.fixture
def shared_folder(spark):
    return Path(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, shared_folder):
    materialized_df = materialize(spark.range(5))
    assert all(str(shared_folder) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 5


def test_scratch_scope_cleans_up_only_its_own_checkpoints_on_failure(
    spark, shared_folder
):
    outer_df = materialize(spark.range(5))
    paths_before = set(shared_folder.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        run_concurrently(
            spark, lambda size: 1 / materialize(spark.range(size)).count(), [0, 1]
        )
    assert set(shared_folder.iterdir()) == paths_before
    assert outer_df.count() == 5


def test_load_cleans_up_checkpoints(spark, lake, shared_folder):
    paths_before = set(shared_folder.iterdir())
    load_batch(
        lake.target(ORDERS), make_df(spark, ORDERS.schema, [order(), order(None)]), "1"
    )
    assert set(shared_folder.iterdir()) == paths_before


def test_temporary_folder_does_not_reuse_existing_directory(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with Storage(spark, str(tmp_path)).temporary_folder(str(tmp_path)) as temp_dir:
        assert Path(temp_dir).parent == tmp_path and Path(temp_dir).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
