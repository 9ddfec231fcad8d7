"""Graph traversal to arbitrary depth, in few iterations even for long paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tillwatch.operators.joins import fan_out_join, lookup_join, prefilter_by_keys
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.scratch import stage

# Hot key detection isn't worth its cost for joins that produce at most this many rows.
_FEW_MATCHES = 2_000_000
# When the frontier is at most this fraction of the known paths, avoid shuffling them all.
_SMALL_FRONTIER_RATIO = 0.05


def with_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Add each node's `root` and its `depth` from that root.

    A node is a root if its parent is null or not in `nodes`. Nodes in a cycle and their descendants
    are dropped.

    Uses pointer jumping: each node tracks its highest known ancestor and merges in the state of
    that ancestor's parent, doubling the distance covered per iteration. Only unresolved nodes are
    rewritten, and ancestors that become hot keys are salted.
    """
    is_pending = F.col("_above").isNotNull()
    initial = nodes.selectExpr(
        "*", f"`{node}` as root", "0L as depth", f"`{parent}` as _above"
    )
    current = stage(initial, "ancestors")
    resolved = current.filter(~is_pending)
    previous_count = None
    while True:
        pending = current.filter(is_pending)
        pending_count = pending.count()
        # A tree's shallowest pending node always resolves, so no progress means only cycles remain.
        if pending_count in (0, previous_count):
            return resolved.drop("_above")
        previous_count = pending_count
        ranges = RangeBounds.sample(pending, [node], ["_above"])
        ancestors = resolved.unionByName(pending).selectExpr(
            f"`{node}` as _above",
            "root as _root",
            "depth as _depth",
            "_above as _beyond",
        )
        updated = lookup_join(pending, ancestors, ranges, "left").select(
            *nodes.columns,
            expr("coalesce(_root, root) as root"),
            expr("coalesce(depth + _depth + 1, depth) as depth"),
            expr("_beyond as _above"),
        )
        current = stage(updated, "ancestors")
        resolved = resolved.unionByName(current.filter(~is_pending))


def shortest_paths(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return the transitive closure of `edges`, with each pair's shortest path length as `hops`.

    Each iteration extends the frontier, the longest paths found so far. Extending it by all known
    paths doubles the search depth, so long chains need few iterations. In a dense graph that would
    find each pair through many intermediate nodes, so it is extended by a single edge instead.
    """
    pairs = edges.select(source, target).toDF("source", "target").distinct()
    known = frontier = single_edges = stage(pairs.withColumn("hops", lit(1)), "paths")
    known_count = frontier_count = known.count()
    depth = 1
    while frontier_count:
        is_small = frontier_count * known_count <= _FEW_MATCHES
        if (
            is_small
            or depth == 1
            or _is_doubling_cheaper(frontier, known, depth, known_count)
        ):
            extensions, depth = known, 2 * depth
        else:
            extensions, depth = single_edges, depth + 1
        if is_small or frontier_count > _SMALL_FRONTIER_RATIO * known_count:
            candidates = _extend_paths(frontier, extensions, is_small)
            existing = known
        else:
            endpoints = frontier.selectExpr("target as source").distinct()
            extensions = prefilter_by_keys(extensions, endpoints, "source")
            candidates = stage(
                _extend_paths(frontier, extensions, is_small), "candidates"
            )
            existing = prefilter_by_keys(known, candidates, "source", "target")
        new_paths = stage(
            candidates.join(existing, ["source", "target"], "left_anti"), "paths"
        )
        is_frontier = F.col("hops") == depth
        new_count, frontier_count = new_paths.agg(
            count("*"), count_if(is_frontier)
        ).first()
        known = known.unionByName(new_paths)
        known_count = known_count + new_count
        frontier = new_paths.filter(is_frontier)
    return known.toDF(source, target, "hops")


def _extend_paths(paths: DataFrame, extensions: DataFrame, is_small: bool) -> DataFrame:
    """Append `extensions` to `paths` and return the minimum hops for each source-target pair."""
    heads = paths.selectExpr("source", "target as via", "hops as head_hops")
    tails = extensions.selectExpr("source as via", "target", "hops")
    joined = heads.join(tails, "via") if is_small else fan_out_join(heads, tails, "via")
    return joined.groupBy("source", "target").agg(expr("min(head_hops + hops) as hops"))


def _is_doubling_cheaper(
    frontier: DataFrame, known: DataFrame, depth: int, known_count: int
) -> bool:
    """Estimate whether one doubling step processes fewer rows than `depth` single-edge steps."""
    incoming = frontier.groupBy(F.col("target").alias("via")).agg(
        count("*").alias("heads")
    )
    outgoing = known.groupBy(F.col("source").alias("via")).agg(
        count("*").alias("paths"), count_if(F.col("hops") == 1).alias("edges")
    )
    cost_exprs = (
        f"ifnull(sum(double(heads) * {col}), 0)" for col in ("paths", "edges")
    )
    doubling_cost, single_edge_cost = (
        incoming.join(outgoing, "via").selectExpr(*cost_exprs).first()
    )
    return doubling_cost <= depth * (single_edge_cost + known_count)
