"""Tests that approver PageRank scores match the exact solution of the linear system."""

import numpy as np
import pytest

from hourbook.networks.approvers import approver_influence
from tests.support import run_sql

LINKS = """
    SELECT assigned_to_user_id AS source, approved_by AS target, count(DISTINCT id) AS weight
    FROM mysql_project_tasks WHERE is_approved = 1 AND source <> target GROUP BY ALL
"""


def test_influence_matches_exact_pagerank(spark, awkward_dir):
    result = (
        approver_influence(spark, awkward_dir).orderBy("user_id").toArrow().to_pydict()
    )

    edges = run_sql(awkward_dir, LINKS).to_pydict()
    users = sorted({*edges["source"], *edges["target"]})
    weights = np.zeros((len(users), len(users)))
    weights[
        np.searchsorted(users, edges["target"]), np.searchsorted(users, edges["source"])
    ] = edges["weight"]
    adj = np.where(weights.any(axis=0), weights, 1)
    exact = np.linalg.solve(
        np.eye(len(users)) - 0.85 * adj / adj.sum(axis=0),
        np.full(len(users), 0.15 / len(users)),
    )

    assert result["user_id"] == users
    assert result["approvals"] == weights.sum(axis=1).tolist()
    assert result["score"] == pytest.approx(exact, abs=1e-9)


def test_influence_is_empty_without_approvals(spark, empty_dir):
    assert approver_influence(spark, empty_dir).isEmpty()
