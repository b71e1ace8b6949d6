"""Test shared folder resolution and the helpers for concurrent jobs."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from courtsight.runtime import (
    SHARED_FOLDER_SETTING,
    cached,
    discarding_scratch,
    materialize,
    run_concurrently,
    get_shared_folder,
    stage,
)
from courtsight.sources.folders import Folder


def make_stub_session(master: str, **conf: str):
    """Build a minimal SparkSession stub for resolving the shared folder."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_shared_folder():
    session = make_stub_session("yarn", **{SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
    assert get_shared_folder(session) == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session(master))


def test_local_mode_reuses_temporary_folder():
    assert get_shared_folder(make_stub_session("local[2]")) == get_shared_folder(
        make_stub_session("local")
    )


def test_stage_runs_once_across_threads(spark):
    class Run:
        calls = 0

        @stage
        def slow(self):
            self.calls += 1
            time.sleep(0.1)
            return self.calls

    run = Run()
    assert run_concurrently(spark, [lambda: run.slow] * 4) == [1] * 4


def test_concurrent_job_failure_propagates(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_cleanup_deletes_only_scratch_tables_created_in_context(spark):
    def get_table_folder(df) -> Folder:
        return Folder(spark, df.inputFiles()[0].rpartition("/")[0])

    existing_folder = get_table_folder(materialize(spark.range(3)))
    with discarding_scratch(spark):
        scoped_folder = get_table_folder(materialize(spark.range(3)))
    assert existing_folder.exists() and not scoped_folder.exists()


def test_shared_cache_persists_until_last_context_exits(spark):
    with cached(spark.range(11)) as outer_df:
        with cached(spark.range(11)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory
