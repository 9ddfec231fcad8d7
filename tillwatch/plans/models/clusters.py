"""Cluster statements by resource usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tillwatch.functions.numbers import log_size
from tillwatch.operators.clustering import with_clusters
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

# Maps each feature to an execution log metric. The feature is the logarithm of the metric's mean.
CLUSTER_FEATURES = {
    "log_elapsed": "elapsed_us",
    "log_cpu": "cpu_us",
    "log_reads": "logical_reads",
    "log_grant": "grant_kb",
}


def statement_clusters(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster statements by time, reads and memory, ordering clusters from fastest to slowest."""
    features = (
        executions_by(
            read_table(spark, data_dir, "exec_log"),
            STATEMENT_KEY,
            *CLUSTER_FEATURES.values(),
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            *(
                log_size(avg(metric)).alias(feature)
                for feature, metric in CLUSTER_FEATURES.items()
            )
        )
    )
    return with_clusters(
        stage(features, "statement-points"), list(CLUSTER_FEATURES), count, "cluster_id"
    )
