"""Test job session settings and the storage of intermediate results."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hourbook.folders import CHECKPOINT_DIR_KEY, get_shared_dir
from hourbook.operators.lineage import materialise, short_lived_tables
from hourbook.operators.together import run_concurrently
from hourbook.session import JOB_SETTINGS, apply_job_settings


def test_job_settings_do_not_override_caller_config(spark):
    session = spark.newSession()
    caller_key, *unset_keys = JOB_SETTINGS
    session.conf.set(caller_key, "false")
    for key in unset_keys:
        session.conf.unset(key)

    apply_job_settings(session)
    assert {key: session.conf.get(key) for key in JOB_SETTINGS} == JOB_SETTINGS | {
        caller_key: "false"
    }


def test_intermediate_results_are_written_to_shared_dir(spark):
    files = materialise(spark.range(1)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cleanup_removes_only_tables_created_in_scope(spark):
    before_df = materialise(spark.range(1))
    with short_lived_tables():
        scoped_files = materialise(before_df).inputFiles()
    after_df = materialise(before_df)

    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert before_df.count() == after_df.count() == 1


def test_steps_run_concurrently_and_inherit_job_group_and_cleanup_scope(spark):
    start_barrier = Barrier(2, timeout=60)
    sc = spark.sparkContext

    def run_step() -> tuple[str, list[str]]:
        start_barrier.wait()
        return (
            sc.getLocalProperty("spark.jobGroup.id"),
            materialise(spark.range(1)).inputFiles(),
        )

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with short_lived_tables():
            results = run_concurrently(spark, run_step, run_step)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [group for group, _ in results] == ["nightly", "nightly"]
    assert not any(
        Path(urlparse(file).path).exists() for _, files in results for file in files
    )


def test_step_error_is_raised_after_other_steps_finish(spark, warehouse):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: warehouse.save("slow", spark.range(3))
        )
    assert warehouse.exists("slow/_SUCCESS")


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
