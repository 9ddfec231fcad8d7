"""First-come, first-served conflict resolution for all-or-nothing claims on keys."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import with_running_sum
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.scratch import stage

CLAIMS_PER_TASK = 250_000

_CLAIM_COLUMNS = ("turn", "owner", "key")
_GRANTED, _WAITING, _REFUSED = range(3)


def find_rejected_owners(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the owners rejected when claims are granted greedily in `turn`, `owner` order.

    `claims` has distinct rows with bigint columns `turn`, `owner` and `key`. An owner is rejected
    if one of its keys was granted to an earlier owner. Rejected owners don't block others.

    Each pass keeps only the conflicting claims, splits them into consecutive chunks of about
    `claims_per_task`, and evaluates the chunks in parallel. An owner stays pending only if it
    depends on an unresolved owner in an earlier chunk. Passes repeat while each resolves at least
    half of the remaining claims. Dependency chains that span many chunks fall back to sequential
    processing, so the total work stays linear.
    """
    empty_df = claims.select("owner").limit(0)
    return functools.reduce(
        DataFrame.union, _resolve_conflicts(claims, claims_per_task), empty_df
    )


def _resolve_conflicts(claims: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    verdict = col("verdict")
    while True:
        conflicts = stage(_find_conflicting_claims(claims), "contested-claims")
        verdicts = stage(
            _evaluate_owners(_assign_chunks(conflicts, chunk_size)), "verdicts"
        )
        yield verdicts.where(verdict == _REFUSED).select("owner")
        if verdicts.where(verdict == _WAITING).isEmpty():
            return
        evaluated = conflicts.join(verdicts, "owner")
        pending = evaluated.where(verdict == _WAITING).select(*_CLAIM_COLUMNS)
        blocked = _find_blocked_owners(
            pending, taken=evaluated.where(verdict == _GRANTED)
        )
        yield blocked
        claims = stage(pending.join(blocked, "owner", "left_anti"), "waiting-claims")
        if 2 * claims.count() > conflicts.count():
            yield from _resolve_conflicts_sequentially(claims, chunk_size)
            return


def _resolve_conflicts_sequentially(
    claims: DataFrame, chunk_size: int
) -> Iterator[DataFrame]:
    """Stage chunks once and resolve them in order, tracking only granted keys needed later."""
    chunks = stage(
        _assign_chunks(claims, chunk_size).select(*_CLAIM_COLUMNS, "piece"), "pieces"
    )
    last_chunks = chunks.groupBy("key").agg(F.max("piece").alias("last_piece"))
    chunks = lookup_join(
        chunks, last_chunks, RangeBounds.sample(chunks, ["owner"], ["key"])
    )
    chunks = stage(chunks.hint("rebalance", "piece"), "pieces", partition_by=["piece"])
    taken = chunks.select("key", "last_piece").limit(0)
    for (chunk_id,) in sorted(chunks.select("piece").distinct().collect()):
        chunk = chunks.where(col("piece") == chunk_id)
        blocked = _find_blocked_owners(chunk, taken)
        unblocked = chunk.join(blocked, "owner", "left_anti")
        rejected = find_rejected_owners(unblocked.select(*_CLAIM_COLUMNS), chunk_size)
        yield blocked.union(rejected)
        granted = unblocked.join(rejected, "owner", "left_anti").select(
            "key", "last_piece"
        )
        taken = stage(
            taken.union(granted).where(col("last_piece") > chunk_id), "taken-keys"
        )


def _find_blocked_owners(claims: DataFrame, taken: DataFrame) -> DataFrame:
    """Return the owners that claim a key in `taken`."""
    owners = claims.join(taken.select("key"), "key", "left_semi").select("owner")
    return stage(owners.distinct(), "blocked-owners")


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys with multiple claimants; `leads` flags the earliest claim per key."""
    earliest_claims = (
        claims.groupBy("key")
        .agg(
            count("*").alias("claimants"),
            F.min(struct("turn", "owner")).alias("leader"),
        )
        .where("claimants > 1")
        # Force a separate shuffle on this side so that AQE can split a hot key's claims.
        .hint("rebalance")
    )
    return claims.join(earliest_claims, "key").selectExpr(
        *_CLAIM_COLUMNS, "owner = leader.owner as leads"
    )


def _assign_chunks(claims: DataFrame, chunk_size: int) -> DataFrame:
    """Add `piece` (chunk id) and `shard`, forming groups of at most about `2 * chunk_size` claims.

    Each owner is assigned to the chunk where its claims begin. An owner with more than `chunk_size`
    claims is hash-partitioned into dedicated shards. All others use shard 0.
    """
    if claims.count() <= chunk_size:
        return claims.selectExpr("*", "0L as piece", "0L as shard")
    owners = stage(
        claims.groupBy("turn", "owner").agg(count("*").alias("wants")), "owners"
    )
    ranges = RangeBounds.sample(owners, ["turn", "owner"])
    totals = with_running_sum(owners, ranges, col("wants"), "through").drop("turn")
    return lookup_join(
        claims, totals, RangeBounds.sample(claims, ["key"], ["owner"])
    ).selectExpr(
        *claims.columns,
        f"(through - wants) div {chunk_size} as piece",
        f"if(wants > {chunk_size}, 1 + pmod(xxhash64(key), ceil(wants / {chunk_size})), 0) as shard",
    )


def _evaluate_owners(chunks: DataFrame) -> DataFrame:
    """Return one verdict per owner. A sharded owner gets its most restrictive shard verdict."""

    def evaluate_chunk(claims: pd.DataFrame) -> pd.DataFrame:
        claims = claims.sort_values(["turn", "owner"])
        keys_by_owner: dict[int, list[int]] = {}
        for owner, key in zip(claims["owner"].tolist(), claims["key"].tolist()):
            keys_by_owner.setdefault(owner, []).append(key)
        taken: set[int] = set()
        # Keys also claimed in an earlier chunk may or may not be available.
        unresolved = set(claims["key"]) - set(claims["key"][claims["leads"]])
        verdicts = []
        for keys in keys_by_owner.values():
            if not taken.isdisjoint(keys):
                verdicts.append(_REFUSED)
            elif unresolved.isdisjoint(keys):
                verdicts.append(_GRANTED)
                taken.update(keys)
            else:
                verdicts.append(_WAITING)
                unresolved.update(keys)
        return pd.DataFrame({"owner": list(keys_by_owner), "verdict": verdicts})

    return (
        chunks.groupBy("piece", "shard")
        .applyInPandas(evaluate_chunk, "owner bigint, verdict int")
        .groupBy("owner")
        .agg(F.max("verdict").alias("verdict"))
    )
