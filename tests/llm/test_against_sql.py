"""Compare the corpus jobs that can be expressed in SQL with their reference queries."""

import pytest

from tests.support import assert_matches_sql
from tillwatch.llm.queries import exact_copies, repeated_passages


@pytest.mark.parametrize("job", [exact_copies, repeated_passages])
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), job, medium_dir)
