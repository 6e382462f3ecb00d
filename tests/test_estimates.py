"""Tests that estimates stay within their error bounds and that samples are unbiased and reproducible."""

import pytest

from hourbook.estimates.sampling import audit_sample, sample_tasks_by_month
from hourbook.estimates.sketches import (
    MAX_ITEMS_TRACKED,
    approx_active_testers,
    approx_approval_wait,
    approx_common_devices,
    estimate_frequent_devices,
)
from hourbook.sources.schemas import DEVICES, TASKS
from hourbook.sources.tables import read_table
from tests.support import row_multiset, query_single_row, run_sql, write_tables


@pytest.fixture(params=["awkward", "large", "empty"])
def data_dir(request, samples, awkward_dir, empty_dir) -> str:
    return {"awkward": awkward_dir, "large": samples["large"], "empty": empty_dir}[
        request.param
    ]


def test_active_tester_counts_within_error_bounds(spark, data_dir):
    violations_sql = """
        WITH exact AS (
            SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'year'), approved_at)) AS start,
                   count(DISTINCT assigned_to_user_id) AS people
            FROM mysql_project_tasks, unnest(['month', 'quarter', 'year', 'all']) AS grains(grain)
            WHERE assigned_to_user_id IS NOT NULL AND approved_at IS NOT NULL
            GROUP BY ALL
        )
        SELECT * FROM exact FULL JOIN result ON exact.grain = result.grain AND start IS NOT DISTINCT FROM period_start
        WHERE (abs(testers - people) <= 0.03 * people) IS NOT TRUE
    """
    assert (
        run_sql(
            data_dir,
            violations_sql,
            result=approx_active_testers(spark, data_dir).toArrow(),
        ).to_pylist()
        == []
    )


def test_approval_wait_percentiles_within_error_bounds(spark, data_dir):
    violations_sql = """
        WITH exact AS (
            SELECT date_trunc('month', approved_at) AS start, foreign_key_type, count(*) AS n,
                   list_sort(list((epoch_us(approved_at) - epoch_us(done_at)) // 1000000)) AS waits
            FROM (SELECT DISTINCT * FROM mysql_project_tasks WHERE approved_at >= done_at)
            GROUP BY ALL
        ), compared AS (
            SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50_seconds, p90_seconds, p99_seconds]) AS estimate
            FROM exact FULL JOIN result ON start = month AND foreign_key_type IS NOT DISTINCT FROM task_origin
        )
        SELECT month, task_origin, q FROM compared
        WHERE (tasks = n AND estimate BETWEEN waits[greatest(floor((q - 0.001) * n), 1)::INT]
                                          AND waits[least(ceil((q + 0.001) * n), n)::INT]) IS NOT TRUE
    """
    assert (
        run_sql(
            data_dir,
            violations_sql,
            result=approx_approval_wait(spark, data_dir).toArrow(),
        ).to_pylist()
        == []
    )


MISCOUNTED_DEVICES = """
    WITH exact AS (
        SELECT description, count(*) AS n, sum(n) OVER () AS total
        FROM mysql_task_list_response_devices WHERE description IS NOT NULL GROUP BY description
    )
    SELECT * FROM exact FULL JOIN result USING (description)
    WHERE if(estimated_rows IS NULL, n < 0.005 * total,
             n >= 0.004 * total AND abs(estimated_rows - n) <= 0.0004 * total AND total_rows = total) IS NOT TRUE
"""


def test_common_device_counts_within_error_bounds(spark, data_dir):
    result = approx_common_devices(spark, data_dir).toArrow()
    assert run_sql(data_dir, MISCOUNTED_DEVICES, result=result).to_pylist() == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_common_devices_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, partitions
):
    def make_description(index: int) -> str:
        return {0: "", 1: "Nova"}.get(
            index % 200, "Orbit" if index % 3 == 0 else f"rare {index}"
        )

    data_dir = write_tables(
        tmp_path,
        {DEVICES: [(None, make_description(i)) for i in range(20 * MAX_ITEMS_TRACKED)]},
    )
    result = estimate_frequent_devices(
        read_table(spark, data_dir, DEVICES).repartition(partitions)
    ).toArrow()

    assert sorted(result["description"].to_pylist()) == ["", "Nova", "Orbit"]
    assert run_sql(data_dir, MISCOUNTED_DEVICES, result=result).to_pylist() == []


def test_sample_is_complete_weighted_and_unbiased(spark, data_dir):
    metrics_sql = """
        WITH population AS (
            SELECT id AS task_id, date_trunc('month', approved_at) AS month,
                   percent_rank() OVER (PARTITION BY month ORDER BY id) < 0.5 AS is_early
            FROM (SELECT DISTINCT * FROM mysql_project_tasks)
            WHERE is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL
        ), months AS (
            SELECT count(is_early) AS n, count(weight) AS drawn, sum(weight) AS weights,
                   count(weight) FILTER (is_early) AS early
            FROM population FULL JOIN result USING (task_id, month) GROUP BY month
        )
        SELECT count(*) FILTER (drawn <> least(n, 50) OR abs(weights - n) > 1e-6) AS wrong_months,
               ifnull(sum(early) / sum(drawn), 0.5) AS early_share
        FROM months
    """
    metrics = query_single_row(
        data_dir, metrics_sql, result=audit_sample(spark, data_dir).toArrow()
    )
    assert metrics == {"wrong_months": 0, "early_share": pytest.approx(0.5, abs=0.05)}


def test_sample_depends_only_on_seed(spark, samples):
    tasks = read_table(spark, samples["small"], TASKS)
    sampled_rows = row_multiset(sample_tasks_by_month(tasks, 5, seed=1))

    assert (
        row_multiset(
            sample_tasks_by_month(tasks.union(tasks).repartition(7), 5, seed=1)
        )
        == sampled_rows
    )
    assert row_multiset(sample_tasks_by_month(tasks, 5, seed=2)) != sampled_rows
