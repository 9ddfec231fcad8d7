"""Compare each job with its reference SQL, if it has any, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import assert_matches_sql, get_as_of_kwargs, write_tables
from tillwatch.jobs import all_jobs, equivalent_sql
from tillwatch.sources.schemas import SCHEMAS

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module")
def sessions(spark, medium_dir, awkward_dir, empty_dir):
    """Create one Spark session per dataset so the comparisons can run concurrently."""
    return {
        data_dir: spark.newSession()
        for data_dir in (medium_dir, awkward_dir, empty_dir)
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(sessions, name):
    job = JOBS[name]

    def compare_with_sql(data_dir):
        try:
            assert_matches_sql(
                job(sessions[data_dir], data_dir, **get_as_of_kwargs(job)),
                job,
                data_dir,
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare_with_sql, sessions))
