"""Streaming output is independent of row order, batch boundaries and restarts."""

from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourbook.definitions import load_sql_definition
from hourbook.jobs import all_jobs
from hourbook.sources.layered import LayeredTable
from hourbook.sources.schemas import (
    ACCOUNTS,
    CELLS,
    DEVICES,
    PROJECTS,
    RUNS,
    SCHEMAS,
    TASKS,
    TEAMS,
    USERS,
)
from hourbook.sources.tables import stream_table
from hourbook.streaming.activity import live_monthly_hours
from hourbook.streaming.spells import live_work_spells
from tests.example import task
from tests.support import (
    arrow_table,
    assert_matches_sql,
    lines,
    inject_failure,
    stored_files,
)

JOBS = all_jobs()

STREAMED_TABLES = {
    "stream_billing_report": [TASKS],
    "stream_monthly_hours": [TASKS],
    "stream_order_form_sheets": [CELLS],
    "stream_overage_alerts": [TASKS],
    "stream_task_devices": [TASKS, DEVICES],
    "stream_team_intake": [TASKS],
    "stream_work_spells": [TASKS],
}


class StreamFeeder:
    """Populate a data directory, writing the streamed tables incrementally in shuffled row order."""

    def __init__(self, source_dir: str, data_dir: Path, streamed_tables: list[str]):
        self.data_dir = str(data_dir)
        self._waiting = {}
        for table_name in SCHEMAS:
            table = pq.read_table(f"{source_dir}/{table_name}.parquet")
            table_dir = data_dir / f"{table_name}.parquet"
            table_dir.mkdir(parents=True)
            if table_name in streamed_tables:
                self._waiting[table_dir] = table.take(
                    Random(0).sample(range(table.num_rows), table.num_rows)
                )
            else:
                pq.write_table(table, table_dir / "all.parquet")

    def send(self, fraction: float) -> None:
        """Write the given fraction of each streamed table's pending rows to a new Parquet file."""
        for table_dir, table in self._waiting.items():
            row_count = round(table.num_rows * fraction)
            pq.write_table(table[:row_count], table_dir / f"{uuid4()}.parquet")
            self._waiting[table_dir] = table[row_count:]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_batches_match_sql_after_restart(
    spark, awkward_dir, tmp_path, warehouse, name
):
    feeder = StreamFeeder(awkward_dir, tmp_path / "data", STREAMED_TABLES[name])

    def run_and_verify() -> None:
        assert_matches_sql(
            JOBS[name](spark, feeder.data_dir, warehouse.root),
            feeder.data_dir,
            load_sql_definition(name),
        )

    feeder.send(0.9)
    run_and_verify()
    feeder.send(1)
    # Fail during compaction: the batch is already written, but not yet committed to the ledger or the checkpoint.
    with inject_failure(LayeredTable, "_compact"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_and_verify()
    run_and_verify()


@pytest.mark.parametrize(
    ("name", "table", "row", "repeats_count"),
    [
        ("stream_task_devices", DEVICES, (5, "A new device"), False),
        (
            "stream_billing_report",
            TASKS,
            task(10**9, "1", project_id=None, task_type_id=101),
            True,
        ),
    ],
    ids=["devices", "report"],
)
def test_batch_writes_only_changed_data(
    spark, samples, tmp_path, warehouse, name, table, row, repeats_count
):
    feeder = StreamFeeder(samples["large"], tmp_path / "data", [])

    def ingest_and_get_file_sizes(rows: list) -> dict[Path, int]:
        pq.write_table(
            arrow_table(table, rows),
            Path(feeder.data_dir, f"{table}.parquet", f"{uuid4()}.parquet"),
        )
        JOBS[name](spark, feeder.data_dir, warehouse.root)
        return {file: file.stat().st_size for file in stored_files(warehouse, "")}

    sizes_before = ingest_and_get_file_sizes([])
    sizes_after = ingest_and_get_file_sizes([row])
    assert sizes_before.items() < sizes_after.items() and sum(
        sizes_after.values()
    ) < 1.03 * sum(sizes_before.values())
    assert repeats_count or ingest_and_get_file_sizes([row]) == sizes_after


def test_delivered_work_reuses_lookups_and_replays_idempotently(
    spark, awkward_dir, tmp_path, warehouse
):
    feeder = StreamFeeder(awkward_dir, tmp_path / "data", [TASKS])
    for fraction in (0.5, 1):
        feeder.send(fraction)
        JOBS["stream_delivered_work"](spark, feeder.data_dir, warehouse.root)
        # Empty the source tables so a later batch finds nothing if it rescans them instead of using the stored lookups.
        for table_name in (ACCOUNTS, DEVICES, PROJECTS, RUNS, TEAMS, USERS):
            pq.write_table(
                arrow_table(table_name, []),
                Path(feeder.data_dir, f"{table_name}.parquet", "all.parquet"),
            )
    # Delete the last batch's commit file to simulate a failure just before the commit and force a replay.
    for commit_file in Path(
        warehouse.root, "checkpoints/live_delivered_work/commits"
    ).glob("*1*"):
        commit_file.unlink()

    result_df = JOBS["stream_delivered_work"](spark, feeder.data_dir, warehouse.root)
    assert_matches_sql(
        result_df, awkward_dir, load_sql_definition("stream_delivered_work")
    )


def test_late_task_merges_two_sessions(spark, tmp_path, warehouse):
    tasks_dir = tmp_path / f"{TASKS}.parquet"
    tasks_dir.mkdir()

    def ingest_and_get_sessions(done_at_by_id: dict[int, str]) -> list[str]:
        rows = [
            {"id": task_id, "assigned_to_user_id": 7, "done_at": ts}
            for task_id, ts in done_at_by_id.items()
        ]
        pq.write_table(
            arrow_table(TASKS, rows), tasks_dir / f"{max(done_at_by_id)}.parquet"
        )
        sessions_df = live_work_spells(
            stream_table(spark, str(tmp_path), TASKS), warehouse
        ).catch_up()
        return lines(sessions_df, "first_done_at", "tasks")

    before = ingest_and_get_sessions(
        {1: "2024-01-30 12:00", 2: "2024-02-03 12:00", 3: "2024-02-05 12:00:01"}
    )
    assert before == [
        "2024-01-30 12:00:00 | 1",
        "2024-02-03 12:00:00 | 1",
        "2024-02-05 12:00:01 | 1",
    ]
    after = ingest_and_get_sessions({1: "2024-01-30 12:00", 4: "2024-02-01 12:00"})
    assert after == ["2024-01-30 12:00:00 | 3", "2024-02-05 12:00:01 | 1"]
    assert ingest_and_get_sessions({2: "2024-02-03 12:00"}) == after


def test_running_query_processes_new_files(spark, samples, tmp_path, warehouse):
    feeder = StreamFeeder(samples["small"], tmp_path / "data", [TASKS])
    feeder.send(0.5)
    live_table = live_monthly_hours(
        stream_table(spark, feeder.data_dir, TASKS, files_per_batch=1), warehouse
    )

    query = live_table.follow("0 seconds")
    try:
        query.processAllAvailable()
        feeder.send(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        live_table.read(), feeder.data_dir, load_sql_definition("stream_monthly_hours")
    )
