"""Test the iterative operators against sequential Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, values
from tillwatch.operators import graphs
from tillwatch.operators.claims import find_rejected_owners
from tillwatch.operators.graphs import shortest_paths, with_roots
from tillwatch.operators.joins import fan_out_join
from tillwatch.sources.scratch import stage


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each intermediate table staged by the graph operators."""
    labels = []

    def stage_spy(df, label):
        labels.append(label)
        return stage(df, label)

    monkeypatch.setattr(graphs, "stage", stage_spy)
    return labels


def reference_roots(parents):
    for node in parents:
        root, depth = node, 0
        while parents[root] in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        if depth <= len(parents):
            yield node, root, depth


def test_with_roots_handles_deep_trees_orphans_and_cycles(spark, passes):
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 600)}
    parents |= {700: 700, 701: 702, 702: 703, 703: 701, 704: 703, 705: None}
    parents |= {
        node: rng.choice([None, 705, rng.randrange(1200)]) for node in range(800, 1100)
    }
    nodes_df = spark.createDataFrame(
        list(parents.items()), "node bigint, parent bigint"
    )
    result_df = with_roots(nodes_df, "node", "parent")
    assert values(result_df, "node", "root", "depth") == sorted(
        reference_roots(parents)
    )
    assert len(passes) <= 13


def reference_shortest_paths(edges):
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, set()).add(target)
    for source, frontier in adjacency.items():
        visited, hops = set(), 1
        while frontier:
            yield from ((source, target, hops) for target in frontier)
            visited |= frontier
            frontier = {
                t for node in frontier for t in adjacency.get(node, ())
            } - visited
            hops += 1


def assert_shortest_paths(spark, edges):
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert values(paths_df) == sorted(reference_shortest_paths(edges))


def test_shortest_paths_converges_quickly_on_long_cycle(spark, passes):
    assert_shortest_paths(
        spark, [(node, (node + 1) % 150) for node in range(150)] + [(200, 200)]
    )
    assert len(passes) <= 10


def test_shortest_paths_on_random_graph_with_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_FEW_MATCHES", 0)
    rng = random.Random(6)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(110)]
    hub_edges = [(0, n) for n in range(20)] + [(n, 0) for n in range(70, 90)]
    assert_shortest_paths(spark, edges + hub_edges)


def test_shortest_paths_converges_quickly_on_hub_with_long_chain(spark, passes):
    hub_edges = [(-n, 0) for n in range(1, 301)] + [(0, n) for n in range(1, 301)]
    assert_shortest_paths(spark, hub_edges + [(n, n + 1) for n in range(300, 328)])
    assert passes.count("paths") <= 7 and "candidates" in passes


def test_fan_out_join_distributes_hot_keys_across_partitions(spark):
    skewed_key_sql = "case when id < {} then 0 when id < {} then 1 else id end as k"
    left_df = spark.range(900).selectExpr(skewed_key_sql.format(600, 620), "id as a")
    right_df = spark.range(900).selectExpr(skewed_key_sql.format(90, 700), "id as b")
    joined_df = fan_out_join(left_df, right_df, "k", matches_per_piece=1000)
    expected = left_df.join(right_df, "k").collect()
    assert_same_rows(joined_df.collect(), expected)
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(expected) / 6


def reference_rejected_owners(claims):
    keys_by_owner = {}
    for _, owner, key in sorted(claims):
        keys_by_owner.setdefault(owner, set()).add(key)
    acquired_keys = set()
    for owner, keys in keys_by_owner.items():
        if keys & acquired_keys:
            yield (owner,)
        else:
            acquired_keys |= keys


def assert_rejected_owners(spark, claims, **options):
    claims_df = spark.createDataFrame(
        sorted(claims), "turn bigint, owner bigint, key bigint"
    )
    assert values(find_rejected_owners(claims_df, **options)) == sorted(
        reference_rejected_owners(claims)
    )


def test_rejects_alternating_owners_in_long_conflict_chain(spark):
    assert_rejected_owners(
        spark, [(-owner, owner, owner + n) for owner in range(5000) for n in (0, 1)]
    )


def test_resolves_conflict_chain_across_ranges(spark):
    chain = [(0, owner, owner + n) for owner in range(150) for n in (0, 1)]
    assert_rejected_owners(spark, chain, claims_per_task=120)


def test_resolves_random_claims_with_key_and_owner_skew(spark):
    rng = random.Random(8)
    priority_by_owner = {owner: rng.randrange(60) for owner in range(300)}
    owner_key_pairs = {
        (owner, rng.randrange(900)) for owner in priority_by_owner for _ in range(2)
    }
    owner_key_pairs |= {(owner, -1) for owner in range(0, 300, 3)}
    owner_key_pairs |= {(owner, key) for owner in (7, 8) for key in range(1000, 1200)}
    claims = [(priority_by_owner[owner], owner, key) for owner, key in owner_key_pairs]
    assert_rejected_owners(spark, claims, claims_per_task=100)


def test_staged_row_count_scales_linearly_with_chain_length(spark, monkeypatch):
    staged_row_counts = []

    def stage_and_count(df, label, **options):
        df = stage(df, label, **options)
        staged_row_counts[-1] += df.count()
        return df

    monkeypatch.setattr("tillwatch.operators.claims.stage", stage_and_count)
    for length in (300, 600):
        staged_row_counts.append(0)
        chain = [(0, owner, owner + n) for owner in range(length) for n in (0, 1)]
        assert_rejected_owners(spark, chain, claims_per_task=150)
    assert staged_row_counts[1] < 2.4 * staged_row_counts[0]
