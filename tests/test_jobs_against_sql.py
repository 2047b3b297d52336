"""Check each job against its reference SQL, where available, on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, get_reference_sql
from tillworks.plans.registry import JOBS

CASES = [
    (job, dataset)
    for job in JOBS
    for dataset in ("medium_data", "odd_data", "empty_data")
    if get_reference_sql(job)
]
CASES += [(job, "empty_data") for job in JOBS if not get_reference_sql(job)]

# These jobs emit summary rows even for empty outputs. Update: 14 outputs. Backfill: 2 dates x (25 outputs + 26 metrics).
EMPTY_INPUT_ROW_COUNTS = {
    "update_published_analytics": 14,
    "backfill_analytics_runs": 2 * (25 + 26),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since serial runs on such small inputs would leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def run_job(job, data_dir):
        return JOBS[job](spark, data_dir).toArrow()

    yield {
        (case["job"], case["shop"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "shop"), CASES)
def test_job_matches_reference_sql(request, results, job, shop):
    result = results.pop((job, shop)).result()
    if get_reference_sql(job):
        assert_matches_sql(
            result, request.getfixturevalue(shop), get_reference_sql(job)
        )
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
