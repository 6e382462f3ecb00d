"""Tests for the command-line interface."""

from datetime import date

import pytest

from hourbook.billing.tasks import Scope
from hourbook.cli import build_parser, build_job_kwargs, main
from hourbook.definitions import load_sql_definition
from hourbook.jobs import all_jobs
from tests.support import assert_matches_sql

JOBS = all_jobs()


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("order_lines in", {}),
        (
            "billing_report in --account-id 7 --excluded-categories 1 2",
            {"scope": Scope(account_id=7, excluded_categories=(1, 2))},
        ),
        (
            "account_billing_report in --account-id 7 --since 2025-01-01 --warehouse-dir out",
            {
                "account_id": 7,
                "scope": Scope(since=date(2025, 1, 1)),
                "warehouse_dir": "out",
            },
        ),
        (
            "predict_renewal in --predict-for 2025-02-01 2025-03-01",
            {"predict_for": (date(2025, 2, 1), date(2025, 3, 1))},
        ),
    ],
)
def test_cli_options_map_to_job_kwargs(command, expected):
    args = vars(build_parser(JOBS).parse_args(command.split()))
    job = JOBS[args.pop("job")]
    del args["master"], args["output"]
    assert build_job_kwargs(job, args) == {"data_dir": "in", **expected}


def test_job_writes_result_to_output_path(spark, samples, tmp_path):
    output_path = str(tmp_path / "lines")
    main(["order_lines", samples["small"], "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path),
        samples["small"],
        load_sql_definition("order_lines"),
    )


def test_help_lists_all_jobs():
    help_text = build_parser(JOBS).format_help()
    assert [name for name in JOBS if name not in help_text] == []
