"""Tests that the output of each deterministic job matches its SQL definition."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from hourbook.definitions import SQL_FILES, load_sql_definition
from hourbook.jobs import all_jobs
from tests.support import assert_matches_sql, get_physical_plan

JOBS = all_jobs()

CASES = [
    *(
        (name, dataset)
        for dataset in ("awkward", "empty")
        for name in JOBS
        if name in SQL_FILES
    ),
    *(
        (name, "medium")
        for name in (
            "billing_report",
            "account_billing_report",
            "sheets_to_billing_report",
        )
    ),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, empty_dir, samples
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single job on small tables leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir, **samples}

    def run_and_compare(name: str, dataset: str) -> DataFrame:
        result = JOBS[name](spark, data_dirs[dataset])
        row_count = assert_matches_sql(
            result, data_dirs[dataset], load_sql_definition(name)
        )
        assert row_count > 0 or dataset == "empty"
        return result

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_and_compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(comparisons, case):
    result = comparisons[case].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
