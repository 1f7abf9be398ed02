"""Tests for the shared scratch directory, parallel jobs and settings validation."""

from types import SimpleNamespace

import pytest

from clickrank.errors import InputError
from clickrank.runtime import files, scratch
from clickrank.runtime.parallel import parallel_map
from clickrank.settings import Settings


def test_intermediate_tables_are_written_to_configured_scratch_dir(spark):
    stored_df = scratch.store(spark.range(3), "numbers")
    assert stored_df.count() == 3
    scratch_dir = scratch.get_scratch_dir(spark).removeprefix("file:")
    assert all(
        f"{scratch_dir}/clickrank/numbers-" in path for path in stored_df.inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = scratch.store(spark.range(3), "earlier")
    with scratch.cleaning_up():
        job_dfs = parallel_map(
            spark, lambda name: scratch.store(existing_df, name), ["one", "two"]
        )
        paths = [path for df in job_dfs for path in df.inputFiles()]
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert existing_df.count() == 3


def test_cluster_requires_shared_scratch_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "record.json").write_text('{"finished": tr')
    assert files.read_json(spark, str(tmp_path / "record.json")) is None


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 6 // n, [1, 0])


@pytest.mark.parametrize(
    "change",
    [{"patience": 0}, {"negatives": -1}, {"learning_rate": 0}, {"scoring_days": ()}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(InputError, match=next(iter(change))):
        Settings(**change)
