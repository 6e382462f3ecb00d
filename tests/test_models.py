"""Tests that models beat baselines on held-out data, score exactly the expected rows, and do not leak future data."""

from collections.abc import Mapping

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourbook.jobs import all_jobs
from hourbook.models.segments import cluster_mixes
from hourbook.sources.schemas import ORDER_FORMS, TASKS
from tests.support import (
    arrow_table,
    assert_same_rows,
    lines,
    query_single_row,
    run_sql,
    write_tables,
)

JOBS = all_jobs()

FACTS = """
    WITH tasks AS (
        SELECT DISTINCT task.*, task.id AS task_id, task_type_category_id AS label, created_at >= '2025-07-01' AS is_new
        FROM mysql_project_tasks AS task LEFT JOIN mysql_task_types AS kind ON kind.id = task_type_id
    ), months AS (
        SELECT account_id, date_trunc('month', approved_at)::DATE AS month, ifnull(sum(hours), 0) AS hours
        FROM tasks WHERE is_billable = 1 AND is_done = 1 AND account_id IS NOT NULL GROUP BY ALL
    ), forms AS (
        SELECT account_id, order_form_id, min(start_date) AS starts, max(end_date) AS ends
        FROM sheets_order_forms WHERE account_id + order_form_id IS NOT NULL GROUP BY ALL HAVING starts <= ends
    ), served AS (
        SELECT DISTINCT account_id, assigned_to_user_id AS user_id, is_new
        FROM tasks WHERE foreign_key_type = 'task_list_response' AND account_id + user_id IS NOT NULL
    ), candidates AS (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY accounts DESC, user_id) AS rank
        FROM (SELECT DISTINCT account_id FROM served WHERE NOT is_new)
        CROSS JOIN (SELECT user_id, count(*) AS accounts FROM served WHERE NOT is_new GROUP BY user_id)
        ANTI JOIN (SELECT * FROM served WHERE NOT is_new) USING (account_id, user_id)
    )
"""

# Per model: a query for the expected keys, and a predicate that every output row must satisfy.
COVERAGE = {
    "predict_task_hours": (
        "SELECT task_id FROM tasks WHERE is_new",
        "predicted_hours BETWEEN 0.01 AND 1e9",
    ),
    "predict_late_tasks": (
        "SELECT task_id FROM tasks WHERE is_new AND due_at IS NOT NULL",
        "late_probability BETWEEN 0 AND 1",
    ),
    "forecast_account_hours": (
        """SELECT DISTINCT account_id, unnest(['2025-10-01', '2025-11-01', '2025-12-01'])::DATE AS month
           FROM months WHERE months.month BETWEEN '2025-07-01' AND '2025-09-01'""",
        "forecast_hours >= 0 AND isfinite(forecast_hours)",
    ),
    "predict_renewal": (
        "SELECT account_id, order_form_id FROM forms WHERE ends BETWEEN '2025-01-01' AND '2025-11-30'",
        "renewal_probability BETWEEN 0 AND 1",
    ),
    "recommend_testers": (
        "SELECT account_id, rank FROM candidates WHERE rank <= 5",
        "(account_id, user_id) IN (SELECT (account_id, user_id) FROM candidates)"
        " AND count(*) OVER (PARTITION BY account_id, user_id) = 1",
    ),
    "infer_missing_category": (
        "SELECT task_id, label IS NOT NULL AS held_out FROM tasks WHERE label IS NULL OR is_new",
        "category_id IN (SELECT label FROM tasks WHERE is_new IS NOT TRUE)",
    ),
}

# Per model: column expressions that alter post-cutoff data. They must not change the predictions.
POST_CUTOFF_REWRITES = {
    "predict_task_hours": {TASKS: "if(created_at >= '2025-07-01', 77, hours) AS hours"},
    "predict_late_tasks": {
        TASKS: "if(created_at >= '2025-07-01', TIMESTAMP '2020-01-01', done_at) AS done_at"
    },
    "forecast_account_hours": {
        TASKS: "if(approved_at >= '2025-10-01', 77, hours) AS hours",
        ORDER_FORMS: "if(start_date >= '2025-10-01', NULL, end_date) AS end_date",
    },
    "predict_renewal": {
        TASKS: "if(approved_at >= '2025-12-01', 77, hours) AS hours",
        ORDER_FORMS: "if(start_date >= '2025-12-01', NULL, start_date) AS start_date",
    },
    "recommend_testers": {
        TASKS: "if(created_at >= '2025-07-01', 1, assigned_to_user_id) AS assigned_to_user_id"
    },
    "infer_missing_category": {
        TASKS: """if(created_at >= '2025-07-01' AND task_type_id IN (SELECT task_type_id FROM tasks WHERE label > 0),
                     (SELECT min(task_type_id) FROM tasks WHERE label > 0), task_type_id) AS task_type_id"""
    },
}


def with_columns_rewritten(
    data_dir: str, output_dir, rewrites: Mapping[str, str]
) -> str:
    rewritten_dir = write_tables(output_dir, {}, added_to=data_dir)
    for table, expression in rewrites.items():
        rows = run_sql(
            data_dir, f"{FACTS} SELECT * REPLACE ({expression}) FROM {table}"
        )
        pq.write_table(
            rows.cast(arrow_table(table, []).schema), f"{rewritten_dir}/{table}.parquet"
        )
    return rewritten_dir


@pytest.mark.parametrize("name", COVERAGE)
def test_edge_case_predictions_are_valid_and_free_of_leakage(
    spark, awkward_dir, tmp_path, name
):
    keys_sql, predicate = COVERAGE[name]
    result = JOBS[name](spark, awkward_dir).toArrow()

    expected = run_sql(awkward_dir, FACTS + keys_sql)
    assert expected.num_rows > 0
    assert_same_rows(result.select(expected.column_names), expected)
    row_checks = run_sql(
        awkward_dir,
        f"{FACTS} SELECT {predicate} AS is_sound FROM result",
        result=result,
    )
    assert set(row_checks["is_sound"].to_pylist()) == {True}

    perturbed = JOBS[name](
        spark, with_columns_rewritten(awkward_dir, tmp_path, POST_CUTOFF_REWRITES[name])
    ).toArrow()
    sort_keys = [(key, "ascending") for key in expected.column_names]
    for column, perturbed_column in zip(
        result.sort_by(sort_keys).columns, perturbed.sort_by(sort_keys).columns
    ):
        assert perturbed_column.to_pylist() == pytest.approx(
            column.to_pylist(), abs=2e-6
        )


@pytest.mark.parametrize("name", [*COVERAGE, "segment_accounts"])
def test_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("predict_task_hours", "1 | 1.0"),
        ("predict_late_tasks", "1 | 0.5"),
        ("infer_missing_category", "1 | False | -"),
    ],
)
def test_falls_back_to_defaults_without_training_data(spark, tmp_path, name, expected):
    data_dir = write_tables(
        tmp_path,
        {TASKS: [{"id": 1, "created_at": "2025-08-01", "due_at": "2025-08-02"}]},
    )
    assert lines(JOBS[name](spark, data_dir)) == [expected]


@pytest.fixture
def score(spark, samples):
    """Return a function that runs a model on the large sample and evaluates its `result` with a SQL query."""

    def evaluate(name: str, query: str) -> dict:
        return query_single_row(
            samples["large"],
            FACTS + query,
            result=JOBS[name](spark, samples["large"]).toArrow(),
        )

    return evaluate


def roc_auc_sql(outcomes_sql: str) -> str:
    """Build a query that computes ROC AUC as `area` from `probability` scores and `happened` labels."""
    return f"""
        SELECT (avg(place) FILTER (happened) - (count_if(happened) + 1) / 2) / count_if(NOT happened) AS area
        FROM (SELECT happened, rank() OVER (ORDER BY probability)
                               + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS place
              FROM ({outcomes_sql}) WHERE happened IS NOT NULL)
    """


def test_task_hours_model_beats_median_baseline(score):
    mae_sql = """
        SELECT avg(abs(hours - predicted_hours)) AS model,
               avg(abs(hours - (SELECT median(hours) FROM tasks WHERE NOT is_new AND hours > 0))) AS rule
        FROM result JOIN tasks USING (task_id) WHERE hours > 0
    """
    metrics = score("predict_task_hours", mae_sql)
    assert metrics["model"] <= 0.6 * metrics["rule"]


def test_late_task_model_meets_auc_threshold(score):
    outcomes_sql = """
        SELECT late_probability AS probability, done_at > due_at AS happened FROM result JOIN tasks USING (task_id)
    """
    assert score("predict_late_tasks", roc_auc_sql(outcomes_sql))["area"] >= 0.85


def test_renewal_model_meets_auc_threshold(score):
    outcomes_sql = """
        SELECT renewal_probability AS probability,
               EXISTS (FROM forms AS next
                       WHERE next.account_id = this.account_id AND next.starts - this.ends BETWEEN 1 AND 31) AS happened
        FROM result JOIN forms AS this USING (account_id, order_form_id)
    """
    assert score("predict_renewal", roc_auc_sql(outcomes_sql))["area"] >= 0.65


def test_forecast_beats_last_month_baseline(score):
    mae_sql = """
        SELECT avg(abs(ifnull(actual.hours, 0) - forecast_hours)) AS model,
               avg(abs(ifnull(actual.hours, 0) - ifnull(last.hours, 0))) AS rule
        FROM result
        LEFT JOIN months AS actual USING (account_id, month)
        LEFT JOIN (SELECT account_id, hours FROM months WHERE month = '2025-09-01') AS last USING (account_id)
    """
    metrics = score("forecast_account_hours", mae_sql)
    assert metrics["model"] <= 0.9 * metrics["rule"]


def test_recommendations_beat_popularity_baseline(score):
    hits_sql = """
        SELECT count(result.rank) AS model, count(popular.rank) AS rule,
               (SELECT count(DISTINCT account_id) FROM result) AS accounts
        FROM served
        LEFT JOIN result USING (account_id, user_id)
        LEFT JOIN (SELECT * FROM candidates WHERE rank <= 5) AS popular USING (account_id, user_id)
        WHERE is_new
    """
    metrics = score("recommend_testers", hits_sql)
    assert metrics["model"] >= max(10 * metrics["rule"], metrics["accounts"] / 4)


def test_category_model_beats_majority_class_baseline(score):
    accuracy_sql = """
        SELECT avg((label = category_id)::INT) AS model,
               avg((label = (SELECT mode(label) FROM tasks WHERE NOT is_new))::INT) AS rule
        FROM result JOIN tasks USING (task_id) WHERE held_out
    """
    metrics = score("infer_missing_category", accuracy_sql)
    assert metrics["model"] >= metrics["rule"] + 0.2


def test_segments_are_compact_and_converged(spark, samples):
    accounts = JOBS["segment_accounts"](spark, samples["large"]).toArrow().to_pydict()
    mixes, segments, assigned_centroids = (
        np.array(accounts[name]) for name in ("mix", "segment", "centre")
    )
    means = np.array([mixes[segments == segment].mean(axis=0) for segment in range(5)])

    np.testing.assert_allclose(mixes.sum(axis=1), 1)
    np.testing.assert_allclose(assigned_centroids, means[segments], atol=1e-4)
    np.testing.assert_array_equal(
        np.linalg.norm(mixes[:, None] - means, axis=2).argmin(axis=1), segments
    )
    assert ((mixes - assigned_centroids) ** 2).sum() <= 0.35 * (
        (mixes - mixes.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "mixes",
    [
        [[0.25, 0.75]],
        [[0.25, 0.75], [0.25, 0.75], [0.5, 0.5]],
        [[1.0, 0.0], [0.0, 1.0]],
    ],
)
def test_fewer_mixes_than_segments(spark, mixes):
    accounts = spark.createDataFrame(list(enumerate(mixes)), ["account_id", "mix"])
    assert [
        row.centre for row in cluster_mixes(accounts).orderBy("account_id").collect()
    ] == mixes
