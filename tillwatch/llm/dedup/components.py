"""Distributed connected components, with all edges and labels held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tillwatch.llm.frames import StageFunction, count_keys, salted_join
from tillwatch.sources.scratch import stage


def merge_components(
    nodes: DataFrame, edges: DataFrame, stage_fn: StageFunction = stage
) -> DataFrame:
    """Relabel each `node` with the smallest `class` connected to its own by edges (`one`, `other`).

    A class's parent is its smallest neighbour. Each iteration redirects the edge to that parent to
    the grandparent, and moves every other edge to the parents of both endpoints. This halves path
    lengths per iteration, until each component is a star rooted at its smallest class.
    """

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        endpoints = greatest("one", "other").alias("one"), least("one", "other").alias(
            "other"
        )
        return stage_fn(
            df.groupBy(*endpoints).agg(F.max("moved").alias("moved")), "links"
        )

    edges = canonicalize_edges(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        edges = edges.filter("one != other")
        parents = edges.groupBy("one").agg(F.min("other").alias("parent"))
        key_counts = count_keys(edges, "one", "other")
        joined = salted_join(edges, parents, "one", spread="other", like=key_counts)
        joined = salted_join(
            joined, parents.toDF("other", "above"), "other", "one", "left", key_counts
        )
        edges = canonicalize_edges(
            joined.selectExpr(
                "if(other = parent, one, parent) as one",
                "ifnull(above, other) as other",
                "other != parent or above is not null as moved",
            )
        )
    roots = edges.selectExpr("one as class", "other as root")
    merged = salted_join(nodes, roots, "class", spread="node", how="left")
    return stage_fn(
        merged.selectExpr("node", "ifnull(root, class) as class"), "classes"
    )
