"""Test that results are unchanged by task failures or the loss of an executor's shuffle files."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.support import assert_matches_sql, values
from tillwatch.jobs import all_jobs
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.stored import Warehouse


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each reading task at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retries_cause_no_gaps_or_duplicates_in_row_numbers(spark, out_dir):
    df = fail_first_attempt(
        spark.range(0, 5000, numPartitions=3).select((col("id") * 7).alias("n"))
    )
    table = Warehouse(spark, out_dir).table("numbered", key="id")
    table.replace(
        fail_first_attempt(with_row_number(df, RangeBounds.sample(df, ["n"]), "id"))
    )
    assert values(table.read()) == [(7 * n, n + 1) for n in range(5000)]


@pytest.mark.parametrize("name", ["price_band_lines", "grant_audit", "call_tree_cost"])
def test_result_is_recomputed_after_shuffle_file_loss(spark, small_dir, name):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    job = all_jobs()[name]
    existing_files = list_shuffle_files()
    result_df = job(spark, small_dir)
    result_df.collect()
    job_shuffle_files = list_shuffle_files() - existing_files
    assert job_shuffle_files
    for file in job_shuffle_files:
        file.unlink(missing_ok=True)
    assert_matches_sql(result_df, job, small_dir)
