"""Test that the shuffle partition count scales with the row count, and only inside the context manager."""

import pytest
from pyspark.sql import SparkSession

from hourbook.operators.shuffles import (
    INITIAL_PARTITIONS,
    PARTITION_SIZES,
    ROWS_PER_PARTITION,
    shuffles_sized_for,
)
from tests.support import Stopped, get_physical_plan


@pytest.fixture
def session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.mark.parametrize(
    ("full_partitions", "expected"), [(0, 4), (10, 11), (100, 101)]
)
def test_partition_count_scales_with_total_row_count(
    session, full_partitions, expected
):
    df = session.range(full_partitions * ROWS_PER_PARTITION)
    with shuffles_sized_for(df, session.range(1).selectExpr("id", "'text'")):
        plan = get_physical_plan(session.range(100).repartition("id"))
    assert f", {expected}), REPARTITION_BY_COL" in plan


def test_session_config_is_restored_on_error(session):
    original_conf = session.conf.getAll
    with pytest.raises(Stopped), shuffles_sized_for(session.range(1)):
        assert PARTITION_SIZES.items() <= session.conf.getAll.items()
        raise Stopped
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", [INITIAL_PARTITIONS, *PARTITION_SIZES])
def test_caller_config_is_not_overridden(session, name):
    session.conf.set(name, "777")
    with shuffles_sized_for(session.range(1)):
        assert session.conf.get(name) == "777"
    assert session.conf.get(name) == "777"


def test_nested_context_preserves_outer_config(session):
    with shuffles_sized_for(session.range(10 * ROWS_PER_PARTITION)):
        with shuffles_sized_for(session.range(1)):
            assert session.conf.get(INITIAL_PARTITIONS) == "10"
        assert session.conf.get(INITIAL_PARTITIONS) == "10"
