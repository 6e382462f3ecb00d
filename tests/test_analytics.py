"""Tests for the more complex analytics and audits, using hand-calculated expected results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbook.analytics.allowances import (
    compute_term_burndown,
    hours_rollover,
    bill_pooled_orders,
    pooled_billing_report,
    roll_over_unused_hours,
    split_task_hours,
    task_invoice_lines,
)
from hourbook.analytics.terms import (
    bridge_committed_value,
    committed_value_movements,
    task_rate_in_force,
)
from hourbook.audits.double_charges import find_double_bookings
from hourbook.audits.order_forms import audit_month_lists
from hourbook.audits.tasks import find_outliers
from hourbook.billing.tasks import Scope
from hourbook.devices.usage import find_frequent_device_sets
from hourbook.functions.dates import month_start
from hourbook.networks.renewals import chain_forms
from hourbook.sources.schemas import DEVICES, ORDER_FORMS, TASKS
from tests.example import EXAMPLE, form, months_of_2024, task
from tests.support import make_dataframe, lines, write_tables


def type_x_work(spark: SparkSession, *approvals: tuple[str, str]) -> DataFrame:
    """Build Type X tasks for account 1 from (approved_at, hours) pairs, with task IDs starting at 1."""
    rows = [
        (task_id, datetime.fromisoformat(ts), Decimal(hours))
        for task_id, (ts, hours) in enumerate(approvals, 1)
    ]
    return spark.createDataFrame(
        rows, "task_id bigint, approved_at timestamp_ntz, hours decimal(10,2)"
    ).withColumns(
        {
            "account_id": lit(1),
            "month": month_start("approved_at"),
            "order_type": lit("Type X"),
        }
    )


def form_term(form_id: int | None, start: str, end: str) -> dict:
    return {
        "order_form_id": form_id,
        "start_date": f"2024-{start}",
        "end_date": f"2024-{end}",
    }


def test_pooled_billing_uses_cheapest_order_first(spark):
    expensive = form(1, months_of_2024(1, 2), "Monthly", type_x=(10, 100, 150))
    cheap = form(1, months_of_2024(1, 2), "Per term", type_x=(10, 60, 70))
    work = type_x_work(
        spark, ("2024-01-05", "8"), ("2024-02-05", "18"), ("2024-03-05", "1")
    )
    pooled = bill_pooled_orders(
        make_dataframe(spark, ORDER_FORMS, [expensive, expensive, cheap]), work
    )

    assert lines(pooled.drop("account_id", "order_type")) == [
        "2024-01-01 | 15.00 | 8.00 | 0.00 | 600.0000 | 0.0000",
        "2024-02-01 | 15.00 | 18.00 | 3.00 | 1300.0000 | 450.0000",
        "2024-03-01 | 0.00 | 1.00 | 1.00 | 0.0000 | 0.0000",
    ]


def test_tasks_consume_allowance_in_approval_order(spark):
    forms = make_dataframe(
        spark, ORDER_FORMS, [form(1, months_of_2024(1), "Monthly", type_x=(10,))]
    )
    work = type_x_work(
        spark,
        ("2024-01-05 12:00", "5"),
        ("2024-01-05 12:00", "2"),
        ("2024-01-05 09:00", "7"),
    )

    assert lines(
        split_task_hours(forms, work),
        "task_id",
        "hours_before",
        "included_hours",
        "overage_hours",
    ) == [
        "1 | 7.00 | 3.00 | 2.00",
        "2 | 12.00 | 0.00 | 2.00",
        "3 | 0.00 | 7.00 | 0.00",
    ]


def test_rollover_is_capped_and_resets_after_gap(spark):
    forms = make_dataframe(
        spark,
        ORDER_FORMS,
        [form(1, months_of_2024(1, 2, 3, 4, 5, 7), "Monthly", type_x=(10,))],
    )
    work = type_x_work(
        spark,
        ("2024-01-05", "3"),
        ("2024-02-05", "-4"),
        ("2024-04-05", "31"),
        ("2024-07-05", "12"),
    )

    assert lines(
        roll_over_unused_hours(forms, work),
        "month",
        "carried_in",
        "overage_hours",
        "carried_out",
    ) == [
        "2024-01-01 | 0.00 | 0.00 | 7.00",
        "2024-02-01 | 7.00 | 0.00 | 17.00",
        "2024-03-01 | 17.00 | 0.00 | 20.00",
        "2024-04-01 | 20.00 | 1.00 | 0.00",
        "2024-05-01 | 0.00 | 0.00 | 10.00",
        "2024-07-01 | 0.00 | 2.00 | 0.00",
    ]


@pytest.mark.parametrize(
    ("max_months", "months", "allowance"), [(50, 50, "0.00"), (0, 60, "10.00")]
)
def test_allowances_and_committed_value_respect_max_months(
    spark, tmp_path, max_months, months, allowance
):
    # Serial date 45306 is 15 January 2024. The task falls in the last of the 60 listed months.
    month_list = ",".join(str(45306 + round(30.44 * month)) for month in range(60))
    forms = [form(1078, month_list, "Monthly", type_x=(10, 100))]
    tasks = [task(1, "4", approved_at="2028-12-05 10:00")]
    data_dir = write_tables(tmp_path, EXAMPLE | {ORDER_FORMS: forms, TASKS: tasks})
    scope = Scope(max_months=max_months)

    assert (
        pooled_billing_report(spark, data_dir, scope)
        .filter("hours_included > 0")
        .count()
        == months
    )
    assert hours_rollover(spark, data_dir, scope).count() == months
    assert lines(task_invoice_lines(spark, data_dir, scope), "allowance") == [allowance]
    assert (
        committed_value_movements(spark, data_dir, max_months)
        .filter("closing_value > 0")
        .count()
        == months
    )


def test_burndown_counts_only_work_within_each_term(spark):
    terms = [
        form_term(1, "01-01", "02-29"),
        form_term(2, "02-01", "03-31"),
        form_term(3, "06-01", "06-30"),
    ]
    forms = make_dataframe(
        spark,
        ORDER_FORMS,
        [form(1, None, "Per term", type_x=(10,)) | term for term in terms],
    )
    work = type_x_work(
        spark,
        ("2023-12-31", "50"),
        ("2024-01-01", "6"),
        ("2024-02-01", "4"),
        ("2024-02-29 23:00", "1"),
    )

    assert lines(
        compute_term_burndown(forms, work),
        "order_form_id",
        "used_hours",
        "remaining_hours",
        "exhausted_on",
    ) == [
        "1 | 11.00 | -1.00 | 2024-02-01",
        "2 | 5.00 | 5.00 | -",
        "3 | 0.00 | 10.00 | -",
    ]


def test_rate_falls_back_to_older_form_when_newer_form_expires(spark, tmp_path):
    forms = [
        form(1078, None, "Monthly", type_x=(1, 100)) | form_term(1, "01-01", "12-31"),
        form(1078, None, "Monthly", type_x=(1, 80)) | form_term(2, "03-01", "03-31"),
        form(1078, None, "Monthly", type_x=(1, 999))
        | form_term(None, "03-01", "03-31"),
        form(1078, None, "Monthly", type_1=(1, 50)) | form_term(3, "04-01", "04-30"),
    ]
    approval_times = ["2023-12-31", "2024-03-31 23:59", "2024-04-01"]
    tasks = [
        task(task_id, "2", approved_at=ts)
        for task_id, ts in enumerate(approval_times, 1)
    ]
    task_rates = task_rate_in_force(
        spark, write_tables(tmp_path, EXAMPLE | {ORDER_FORMS: forms, TASKS: tasks})
    )

    assert lines(task_rates) == [
        "1 | - | - | -",
        "2 | 2 | 80.00 | 160.0000",
        "3 | 1 | 100.00 | 200.0000",
    ]


def test_committed_value_bridge(spark):
    forms = [
        form(1, months_of_2024(*months), "Monthly", type_x=(1, 10))
        for months in [(1, 2, 3, 5), (2,)]
    ]
    bridge = bridge_committed_value(make_dataframe(spark, ORDER_FORMS, forms))

    # Opening, new, returned, expansion, contraction, churned and closing value.
    assert {row.month.month: row[1:] for row in bridge.collect()} == {
        1: (0, 10, 0, 0, 0, 0, 10),
        2: (10, 0, 0, 10, 0, 0, 20),
        3: (20, 0, 0, 0, 10, 0, 10),
        4: (10, 0, 0, 0, 0, 10, 0),
        5: (0, 0, 10, 0, 0, 0, 10),
        6: (10, 0, 0, 0, 0, 10, 0),
    }


def test_audit_reports_lost_hours_for_malformed_month_list(spark):
    malformed_form = form(
        1, f"{months_of_2024(1, 1)},,soon", "Per term", type_x=(10,), type_1=(2,)
    )
    audit = audit_month_lists(
        make_dataframe(
            spark, ORDER_FORMS, [malformed_form | form_term(1, "01-15", "03-01")]
        )
    )
    assert lines(audit, "used", "unreadable", "repeated", "unlisted", "lost_hours") == [
        "2 | 1 | 1 | 2 | 6.00"
    ]


def test_adjacent_time_reports_do_not_overlap(spark):
    periods = {1: ("09:00", "2"), 2: ("11:00", "1"), 3: ("10:30:00.5", "0.75")}
    time_reports = [
        task(
            task_id,
            hours,
            starts_at=f"2024-01-05 {start}",
            foreign_key_type="time_reporting",
        )
        for task_id, (start, hours) in periods.items()
    ]
    overlaps = find_double_bookings(make_dataframe(spark, TASKS, time_reports * 2))
    assert lines(overlaps, "task_id", "other_task_id", "overlap_seconds") == [
        "1 | 3 | 1799",
        "2 | 3 | 900",
    ]


def test_finds_outliers_when_spread_is_zero(spark):
    large_group = [
        task(task_id, hours)
        for task_id, hours in enumerate(["3.01", "3.00", "-1.01", *["1"] * 17])
    ]
    small_group = [
        task(task_id, hours, task_type_id=7)
        for task_id, hours in enumerate(["60", *["1"] * 18], 100)
    ]
    outliers = find_outliers(
        make_dataframe(spark, TASKS, large_group + small_group * 2)
    )
    assert lines(outliers, "hours", "median_hours", "spread") == [
        "-1.01 | 1.00 | 0.00",
        "3.01 | 1.00 | 0.00",
    ]


def test_forms_with_same_start_date_are_chained_only_via_predecessor(spark):
    terms = [
        *(
            form_term(5, "01-01", "01-31"),
            form_term(4, "02-01", "02-29"),
            form_term(3, "02-01", "03-31"),
        ),
        *(form_term(1, "06-01", "06-30"), form_term(2, "06-01", "06-30")),
    ]
    chains = chain_forms(
        make_dataframe(spark, ORDER_FORMS, [{"account_id": 1} | term for term in terms])
    )
    assert dict(chains.select("order_form_id", "chain_id").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        5: 3,
    }


def test_frequent_device_sets_ignore_case_and_oversized_response(spark):
    rows = [
        (response_id, name)
        for response_id in range(5)
        for name in ("A", " a", "b", "c")
    ]
    rows += [(response_id, "d") for response_id in range(4)] + [
        (9, f"farm {i}") for i in range(5000)
    ]
    assert lines(
        find_frequent_device_sets(make_dataframe(spark, DEVICES, rows)),
        "devices",
        "responses",
    ) == [
        "['a', 'b', 'c'] | 5",
        "['a', 'b'] | 5",
        "['a', 'c'] | 5",
        "['b', 'c'] | 5",
    ]
