from pathlib import Path
from types import SimpleNamespace

import pytest

from lateboard.sources.outputs import OutputDirectory
from lateboard.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
)


def test_checkpoints_and_default_outputs_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert OutputDirectory.open(spark, None, "job").root.startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)


def test_run_concurrently_returns_results_by_key_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"bad": lambda: 1 / 0})


def test_rerun_overwrites_output_tables_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    output_dir = OutputDirectory.open(spark, str(tmp_path), "job")
    output_dir.write("numbers", spark.range(9))
    assert output_dir.write("numbers", spark.range(2)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep me"
