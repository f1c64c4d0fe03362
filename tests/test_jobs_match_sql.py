"""Every job that has SQL beside it returns what that SQL states, on three kinds of data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.errors import CheckFailed
from tallyworks.plans.catalog import discover_jobs, get_reference_sql
from tests.awkward_tables import LARGE_DATA_SETTINGS
from tests.comparing import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}
SETTINGS = {"sample_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}
JOBS_REJECTING_EMPTY_INPUT = {"pick_rate_workflow"}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark, configured):
    """Compare the selected jobs side by side, since each alone would leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_returns_what_its_sql_states
    }

    def compare(name):
        if request.param == "empty_dir" and name in JOBS_REJECTING_EMPTY_INPUT:
            pytest.raises(CheckFailed, JOBS[name], spark, data_dir)
        else:
            assert_matches_sql(
                JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
            )

    with configured(SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, name)
            for name in reversed(JOBS)
            if name in selected
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_what_its_sql_states(comparisons, name):
    comparisons[name].result()
