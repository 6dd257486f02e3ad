"""Tests that each job with a reference SQL statement matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowwarden.plans import sql
from flowwarden.plans.catalog import JOBS
from tests.support import collect_rows

JOBS_REQUIRING_FILES = [
    "flow_schema_inference",
    "convert_all_captures",
    "convert_latest_capture",
]
CASES = [
    (name, dataset)
    for name in filter(sql.has_statement, JOBS)
    for dataset in ("sample", "awkward", "empty")
    if not (dataset == "empty" and name in JOBS_REQUIRING_FILES)
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a future for each selected case. Jobs run concurrently because query planning dominates their runtime."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return result_df.schema.simpleString(), collect_rows(result_df)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_REQUIRING_FILES)
def test_job_raises_when_required_file_is_missing(spark, empty_dir, name):
    with pytest.raises(FileNotFoundError, match="folder has no file"):
        JOBS[name](spark, empty_dir)
