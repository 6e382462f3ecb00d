"""Tests for the billing rules, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hourbook.audits.double_counting import double_counted_hours
from hourbook.billing.orders import monthly_orders, orders_monthly
from hourbook.billing.tasks import Scope, tasks_in_scope
from hourbook.billing.work import (
    delivered_work,
    delivered_work_monthly,
    aggregate_granular_work,
)
from hourbook.plans.billing_run import account_billing_report
from hourbook.sources import schemas
from hourbook.sources.tables import Sources
from tests.example import EXAMPLE, form, task
from tests.support import make_dataframe, lines, write_tables


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE)


def test_granular_work(spark, example_dir):
    work = delivered_work(spark, example_dir, scope=Scope(account_id=1078))

    assert lines(
        work, "task_id", "creator_role", "is_done_str", "assignee_country", "devices"
    ) == [
        "1 | TM | - | BR | Orbit 8, eNova 15",
        "10 | TL | - | BR | -",
        "11 | TL | completed, not approved | BR | -",
        "2 | TL | - | BR | -",
        "3 | Other | - | BR | -",
        "4 | Client | - | BR | -",
        "8 | Other | allocated, not completed | - | -",
    ]
    assert lines(
        work.filter("task_id < 3"),
        "task_id",
        "created_at",
        "done_at_utc",
        "approved_at",
        "r_end_date",
    ) == [
        "1 | 2024-01-02 00:00:00 | 2024-01-04 09:00:00 | 2024-01-31 00:00:00 | 2024-01-31 00:00:00",
        "2 | 2024-01-02 00:00:00 | 2024-01-03 08:00:00 | 2024-01-31 00:00:00 | -",
    ]
    assert lines(
        spark.sql("SELECT team_name, sum(hours) FROM delivered_work GROUP BY team_name")
    ) == ["Blue | 35.50"]


def test_report_for_one_account(spark, example_dir):
    report = account_billing_report(spark, example_dir)

    # Eight listed months with six order types each, plus one row for work with no matching order.
    assert report.count() == 8 * 6 + 1
    assert lines(report.filter("hours_delivered > 0").drop("account_id")) == [
        "2024-01-01 | Type 1 | 3.33 | 90.00 | 120.00 | 6.00 | 1 | 3.33 | 2.67 | 299.7000 | 0.0000",
        "2024-01-01 | Type 1 | 5.00 | 80.00 | 0.00 | 6.00 | 1 | 5.00 | 1.00 | 400.0000 | 0.0000",
        "2024-01-01 | Type X | 0.00 | 0.00 | 0.00 | 12.50 | 2 | 0.00 | 12.50 | 0.0000 | 0.0000",
        "2024-01-01 | Type X | 10.00 | 100.00 | 150.00 | 12.50 | 2 | 10.00 | 2.50 | 1000.0000 | 375.0000",
        "2024-02-01 | Ad hoc | 0.00 | 0.00 | 0.00 | 2.00 | 1 | 0.00 | 2.00 | 0.0000 | 0.0000",
    ]


def test_unknown_account_has_no_work(spark, example_dir):
    report = account_billing_report(spark, example_dir, account_id=1)
    assert lines(report.agg(count("*"), F.sum("tasks_delivered"))) == ["48 | 0"]


@pytest.mark.parametrize(
    ("scope", "task_ids"),
    [
        (Scope(), {1, 2, 3, 4, 8, 10, 11, 12}),
        (Scope(account_id=2000), {12}),
        (Scope(since=date(2024, 2, 1)), {4, 8, 11}),
        (Scope(excluded_categories=(1, 2)), {4, 6}),
        (Scope(excluded_categories=()), {1, 2, 3, 4, 6, 8, 10, 11, 12}),
    ],
)
def test_scope_filters_tasks(spark, example_dir, scope, task_ids):
    assert {
        row.id for row in tasks_in_scope(Sources(spark, example_dir), scope).collect()
    } == task_ids


def test_month_list_parsing(spark):
    month_lists = [
        "45292,45323,45352",
        ",45292,45323,",
        "45292,,45352",
        "45292,45322",
        "45292,x",
        "",
        None,
    ]
    forms = [
        form(account_id, months, "Per term", type_x=("-0.05",))
        for account_id, months in enumerate(month_lists)
    ]
    orders = monthly_orders(make_dataframe(spark, schemas.ORDER_FORMS, forms)).filter(
        "order_type = 'Type X'"
    )

    assert lines(
        orders, "account_id", "order_month", "month_count", "hours_included_monthly"
    ) == [
        "0 | 2024-01-01 | 3 | -0.02",
        "0 | 2024-02-01 | 3 | -0.02",
        "0 | 2024-03-01 | 3 | -0.02",
        "1 | 2024-01-01 | 2 | -0.03",
        "1 | 2024-02-01 | 2 | -0.03",
        "2 | 2024-01-01 | 3 | -0.02",
        "2 | 2024-03-01 | 3 | -0.02",
        "3 | 2024-01-01 | 2 | -0.03",
        "3 | 2024-01-01 | 2 | -0.03",
        "4 | 2024-01-01 | 2 | -0.03",
    ]


def test_months_over_limit_count_for_proration_but_are_not_billed(spark):
    forms = make_dataframe(
        spark,
        schemas.ORDER_FORMS,
        [form(1, ",".join(["45292"] * 60), "Per term", type_x=(600,))],
    )
    assert lines(
        monthly_orders(forms).agg(count("*"), F.sum("hours_included_monthly"))
    ) == ["300 | 500.00"]


def test_months_over_limit_are_stored_and_limit_can_be_disabled(
    spark, tmp_path, warehouse
):
    months = ",".join(str(45292 + 31 * n) for n in range(60))
    data_dir = write_tables(
        tmp_path / "data",
        {schemas.ORDER_FORMS: [form(1, months, "Per term", type_x=(600,))]},
    )

    for max_months, billed in {50: 50, 0: 60}.items():
        assert (
            orders_monthly(spark, data_dir, warehouse.root, max_months).count()
            == 6 * billed
        )
        assert lines(spark.read.parquet(warehouse.path("cut_months")), "position") == [
            *map(str, range(billed + 1, 61))
        ]
    assert (
        account_billing_report(spark, data_dir, scope=Scope(max_months=0)).count()
        == 360
    )


def test_unparseable_months_are_stored(spark, example_dir, warehouse):
    orders_monthly(spark, example_dir, warehouse.root)
    assert lines(spark.read.parquet(warehouse.path("unreadable_months"))) == [
        "2000 | - | 3 | soon"
    ]


def test_join_fanout_multiplies_hours_but_not_task_count(spark, tmp_path):
    tables_with_duplicates = {
        schemas.TASKS: [task(1, "1.5", approved_by=1)] * 2,
        schemas.USERS: [(1, "BR"), (1, "PT")],
        schemas.TEAMS: [(1078, "Blue")] * 3,
    }
    data_dir = write_tables(tmp_path, EXAMPLE | tables_with_duplicates)

    # Two task rows, two user rows in each of three roles, and three team rows fan out to 48 rows of 1.5 hours.
    expected = ["1078 | 2024-01-01 | TYPE X | 1 | 72.00"]
    assert lines(aggregate_granular_work(delivered_work(spark, data_dir))) == expected
    assert lines(delivered_work_monthly(spark, data_dir)) == expected
    assert lines(double_counted_hours(spark, data_dir)) == [
        "1078 | 2024-01-01 | 1.50 | 1.50 | 69.00 | 72.00 | 144.00"
    ]
