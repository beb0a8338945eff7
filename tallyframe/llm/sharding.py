"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Implements Ugander and Backstrom (2013) with DataFrame operations only. Linked documents are first distributed evenly,
ignoring their links. In each round, every document proposes a move to the shard with most of its neighbours, and each
shard admits the highest-gain moves up to its quota: its free capacity plus the size of its outgoing documents.
Unlinked documents can go to any shard, so they are assigned last to balance the shard sizes.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import lookup_join
from tallyframe.sources.folders import stored

# Storage overhead per record, excluding its text.
RECORD_BYTES = 16

# Target number of id and size rows (about 10 MB) per task and output file.
ROWS_PER_TASK = 200_000

# Size tier boundaries, as multiples of the mean document size. Tiers are assigned from largest to smallest, so that
# each one corrects the imbalance left by the previous one.
_TIER_BOUNDS = (2.0, 0.5)


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, stored ``size``, ``text_crc32`` and ``text_key`` (equal for identical texts)."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    stats = documents.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.struct(
            F.xxhash64(text_bytes).alias("hash"), F.crc32(text_bytes).alias("checksum")
        ).alias("text_key"),
    )
    return stored(stats, "document-sizes")


def build_group_links(rows: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest id with the same ``key``, giving a star per group instead of all pairs."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("fact_rows")
    )
    groups = stored(
        groups.filter(F.col("fact_rows") > 1).coalesce(_tasks(rows)), "groups"
    )
    return lookup_join(
        rows.select("doc_id", key), groups, [key], key_sizes=groups
    ).select("doc_id", "first_id")


def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.03,
    rounds: int | None = None,
) -> DataFrame:
    """Add a ``shard`` and a consecutive per-shard ``slot`` to ``rows``, which must have ``doc_id`` and ``size``.

    ``links`` has two id columns; self-links and links to unknown documents are ignored. No move grows a shard more
    than ``slack`` above the mean size, so a group that is too large for one shard is split, and no round increases
    the edge cut. Rows with the same id, including null, go to the same shard. Ties are broken by a hash of the id,
    so the result is independent of the input partitioning. Label propagation runs until convergence, unless
    ``rounds`` sets a limit.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    keyed = rows.drop("shard", "slot").select(
        _node_key(F.col("doc_id")).alias("node"), F.struct("*").alias("row")
    )
    size = F.coalesce(F.sum("row.size"), F.lit(0))
    nodes = keyed.groupBy("node").agg(
        size.alias("size"), F.count("*").alias("fact_rows")
    )
    num_tasks = _tasks(rows)
    nodes = stored(nodes.coalesce(num_tasks), "nodes")
    num_nodes, total_size = nodes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    edges = _build_edges(links)
    layout = _ShardLayout(shards, num_nodes, total_size, max(num_tasks, _tasks(edges)))

    degrees = layout.compact(edges.groupBy("node").agg(F.count("*").alias("degree")))
    initial, loads = layout.level_out(
        nodes.select("node", "size").join(degrees, "node"), [0] * shards
    )
    linked, loads = _propagate_labels(
        initial,
        loads,
        edges,
        layout,
        capacity=total_size / shards * (1 + slack),
        rounds=rounds,
    )
    unlinked, _ = layout.level_out(
        nodes.select("node", "size").join(linked, "node", "left_anti"), loads
    )
    assignments = linked.select("node", "shard").union(unlinked.select("node", "shard"))

    sharded = stored(
        lookup_join(keyed, assignments, ["node"], key_sizes=nodes), "sharded-rows"
    )
    numbered = layout.running_total(sharded, "shard", F.lit(1), tie=F.xxhash64("row"))
    return numbered.select("row.*", "shard", F.col("before").alias("slot"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row, linking identical texts.

    Null texts are treated as empty strings. Rows with a null id are assigned by their text like any other row.
    Duplicate rows each get a slot, a text larger than a shard is not split, other columns are ignored, and empty
    input returns no rows. Texts are read once and never shuffled.
    """
    id_columns = {
        "given_id": F.col("doc_id"),
        "doc_id": F.coalesce("doc_id", "text_key.hash"),
    }
    stats = compute_document_stats(documents).withColumns(id_columns)
    sharded = assign_shards(
        stats.drop("text_key"), build_group_links(stats, "text_key"), shards
    )
    return sharded.withColumn("doc_id", F.col("given_id")).drop("given_id")


class _MoveStats(NamedTuple):
    """Effect of a set of moves on one shard: outgoing bytes, incoming bytes and the smallest incoming node size."""

    leaving: int = 0
    arriving: int = 0
    smallest: int | None = None


class _ShardLayout:
    """Sorts rows in a deterministic pseudo-random order and splits that order into shards."""

    def __init__(self, shards: int, num_nodes: int, total_size: int, num_tasks: int):
        self._shards = shards
        self._tasks = num_tasks
        self._bucket_bits = num_nodes.bit_length() // 3 + 3
        self._mean_size = total_size / max(num_nodes, 1)

    def compact(self, table: DataFrame) -> DataFrame:
        """Coalesce ``table`` so that its last stage uses no more tasks than the node and edge counts require.

        The session's shuffle partition count is sized for texts. With only ids and sizes the partitions are nearly
        empty, yet every round would cost a task per partition and stage, and a file per partition and stored table.
        """
        return table.coalesce(self._tasks)

    def store(self, table: DataFrame, purpose: str) -> DataFrame:
        return stored(self.compact(table), purpose)

    def level_out(
        self, nodes: DataFrame, loads: list[int]
    ) -> tuple[DataFrame, list[int]]:
        """Assign each node a ``shard`` by water-filling on top of ``loads``. Return the nodes and the updated loads."""
        tier = sum(
            (F.col("size") <= bound * self._mean_size).cast("int")
            for bound in _TIER_BOUNDS
        )
        tiered = self.compact(nodes).withColumn("tier", tier)
        with_offsets = self.store(
            self.running_total(tiered, "tier", F.col("size")), "lined-up-nodes"
        )
        shard = F.lit(0)
        for tier_id, tier_bytes in sorted(
            self.compact(with_offsets.groupBy("tier").agg(F.sum("size"))).collect()
        ):
            in_tier = F.col("tier") == tier_id
            shard = F.when(
                in_tier, _assign_by_water_filling(loads, tier_bytes)
            ).otherwise(shard)
            tier_loads = self.loads(
                with_offsets.filter(in_tier).withColumn("shard", shard)
            )
            loads = [load + tier_load for load, tier_load in zip(loads, tier_loads)]
        return with_offsets.select(*nodes.columns, shard.alias("shard")), loads

    def running_total(
        self,
        rows: DataFrame,
        group: str,
        weight: Column,
        rank: Column | None = None,
        tie: Column | None = None,
    ) -> DataFrame:
        """Add ``before``, the total weight of the preceding rows in the group, ordered by ``rank`` and then by hash.

        The sum is computed within hash buckets and then across bucket totals. There are about 8 * cbrt(n) buckets, so
        even with fifty billion rows no window partition holds more than a few million.
        """
        node_hash = F.xxhash64("node")
        rank = F.lit(0) if rank is None else rank
        bucket = F.struct(
            rank.alias("rank"),
            F.shiftright(node_hash, 64 - self._bucket_bits).alias("draws"),
        )
        bucketed = rows.withColumns({"bucket": bucket, "weight": weight})
        group_window = Window.partitionBy(group).orderBy("bucket")
        bucket_totals = self.compact(
            bucketed.groupBy(group, "bucket").agg(F.sum("weight").alias("weight"))
        )
        start = F.sum("weight").over(group_window) - F.col("weight")
        starts = self.compact(
            bucket_totals.select(group, "bucket", start.alias("start"))
        )
        bucket_window = Window.partitionBy(group, "bucket").orderBy(
            node_hash, "node" if tie is None else tie
        )
        cumsum = F.sum("weight").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals = bucketed.join(starts, [group, "bucket"]).withColumn(
            "before", F.col("start") + cumsum - F.col("weight")
        )
        return totals.drop("bucket", "weight", "start")

    def loads(self, assignments: DataFrame) -> list[int]:
        """Return the size of each shard in bytes."""
        bytes_by_shard = dict(
            self.compact(assignments.groupBy("shard").agg(F.sum("size"))).collect()
        )
        return [bytes_by_shard.get(shard, 0) for shard in range(self._shards)]

    def traffic(self, moves: DataFrame) -> list[_MoveStats]:
        """Return per-shard statistics for moving every node in ``moves`` from its ``shard`` to its ``target``."""
        size, null = F.col("size"), F.lit(None)
        endpoints = F.array(
            F.struct(F.col("shard"), size.alias("leaving"), null.alias("arriving")),
            F.struct(
                F.col("target").alias("shard"),
                null.alias("leaving"),
                size.alias("arriving"),
            ),
        )
        by_shard = moves.select(F.inline(endpoints)).groupBy("shard")
        aggregated = by_shard.agg(
            F.sum("leaving"), F.sum("arriving"), F.min("arriving")
        )
        stats_by_shard = {
            shard: _MoveStats(leaving or 0, arriving or 0, smallest)
            for shard, leaving, arriving, smallest in self.compact(aggregated).collect()
        }
        return [
            stats_by_shard.get(shard, _MoveStats()) for shard in range(self._shards)
        ]


def _tasks(table: DataFrame) -> int:
    """Return the task count for a table of ids and sizes: proportional to its rows, and at least one per core."""
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(table.count() / ROWS_PER_TASK),
    )


def _assign_by_water_filling(loads: Sequence[int], total_bytes: int) -> Column:
    """Return each row's shard, distributing ``total_bytes`` so that the least-loaded shards reach the same load."""
    level = min(
        (total_bytes + used) / count
        for count, used in enumerate(accumulate(sorted(loads)), start=1)
    )
    target_shards = [shard for shard, load in enumerate(loads) if load <= level]
    bounds = [
        *accumulate(level - loads[shard] for shard in target_shards[:-1]),
        math.inf,
    ]
    midpoint = F.col("before") + F.col("size") / 2
    return F.get(
        F.lit(target_shards),
        F.size(F.filter(F.lit(bounds), lambda bound: bound <= midpoint)),
    )


def _node_key(doc_id: Column) -> Column:
    """Wrap the id in a struct to make it a null-safe join key."""
    return F.struct(doc_id.cast("bigint").alias("id"))


def _build_edges(links: DataFrame) -> DataFrame:
    src, dst = (_node_key(links[name]) for name in links.columns)
    directions = F.array(
        *(
            F.struct(a.alias("node"), b.alias("other"))
            for a, b in ((src, dst), (dst, src))
        )
    )
    symmetric_edges = stored(
        links.filter(src != dst).select(F.inline(directions)), "links"
    )
    return stored(symmetric_edges.distinct().coalesce(_tasks(symmetric_edges)), "edges")


def _propagate_labels(
    nodes: DataFrame,
    loads: list[int],
    edges: DataFrame,
    layout: _ShardLayout,
    capacity: float,
    rounds: int | None,
) -> tuple[DataFrame, list[int]]:
    """Move nodes until convergence or for at most ``rounds``. Return them with their final ``shard``, and the loads.

    Every move reduces the edge cut, which guarantees termination. If no preferred move can be admitted, nodes fall
    back to shards with free capacity.
    """
    for _ in repeat(None) if rounds is None else range(rounds):
        free_bytes = [capacity - load for load in loads]
        neighbours = layout.compact(_join_neighbours(nodes, edges))
        for quotas in ([capacity] * len(loads), free_bytes):
            proposals = layout.store(
                _propose_moves(nodes, neighbours, F.lit(quotas), layout), "wishes"
            )
            if proposals.isEmpty():
                return nodes, loads
            if admission := _admit_moves(proposals, neighbours, free_bytes, layout):
                break
        else:
            return nodes, loads
        admitted, move_stats = admission
        with_targets = nodes.join(admitted.select("node", "target"), "node", "left")
        nodes = layout.store(
            with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            ),
            "labels",
        )
        loads = [
            load - stats.leaving + stats.arriving
            for load, stats in zip(loads, move_stats)
        ]
    return nodes, loads


def _admit_moves(
    proposals: DataFrame,
    neighbours: DataFrame,
    free_bytes: list[float],
    layout: _ShardLayout,
) -> tuple[DataFrame, list[_MoveStats]] | None:
    """Admit the highest-gain moves that fit each ``target``'s quota: its ``free_bytes`` plus its outgoing bytes.

    The initial quotas assume that every move is admitted. Each rejection lowers the source shard's quota, and this
    repeats until all quotas hold at once. Moves are ranked only if some fit and others do not. Return the admitted
    moves and their per-shard statistics, or None if no move is admitted.
    """

    def compute_quotas(move_stats: list[_MoveStats]) -> list[float]:
        return [free + stats.leaving for free, stats in zip(free_bytes, move_stats)]

    moves = layout.store(
        _resolve_move_conflicts(proposals, neighbours, layout), "movers"
    )
    move_stats = layout.traffic(moves)
    quotas = compute_quotas(move_stats)
    if not any(
        stats.smallest is not None and stats.smallest <= quota
        for stats, quota in zip(move_stats, quotas)
    ):
        return None
    if all(
        stats.smallest is None or stats.arriving <= quota
        for stats, quota in zip(move_stats, quotas)
    ):
        return moves, move_stats
    eligible = moves.filter(F.col("size") <= F.get(F.lit(quotas), "target"))
    ranked = layout.store(
        layout.running_total(eligible, "target", F.col("size"), rank=-F.col("gain")),
        "queue",
    )
    while True:
        admitted = ranked.filter(
            F.col("before") + F.col("size") <= F.get(F.lit(quotas), "target")
        )
        move_stats = layout.traffic(admitted)
        if all(stats.smallest is None for stats in move_stats):
            return None
        previous_quotas, quotas = quotas, compute_quotas(move_stats)
        if quotas == previous_quotas:
            return admitted, move_stats


def _join_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each edge to the shard and degree of its other endpoint. Edges of high-degree nodes are salted."""
    lookup = nodes.select("node", "shard", "degree").toDF(
        "other", "target", "fact_rows"
    )
    return lookup_join(edges, lookup, ["other"], key_sizes=lookup).withColumnRenamed(
        "fact_rows", "other_degree"
    )


def _propose_moves(
    nodes: DataFrame, neighbours: DataFrame, quotas: Column, layout: _ShardLayout
) -> DataFrame:
    """Return the nodes that would ``gain`` neighbours by moving to a ``target`` shard whose quota they fit."""
    counts = layout.compact(
        neighbours.groupBy("node", "target").agg(F.count("*").alias("pull"))
    ).join(nodes, "node")
    is_current_shard = F.col("target") == F.col("shard")
    is_eligible = ~is_current_shard & (F.col("size") <= F.get(quotas, "target"))
    best = F.max(
        F.when(
            is_eligible,
            F.struct("pull", F.xxhash64("node", "target").alias("draw"), "target"),
        )
    )
    gain = best["pull"] - F.sum(F.when(is_current_shard, F.col("pull")).otherwise(0))
    moves = counts.groupBy("node", "size", "degree", "shard").agg(
        best["target"].alias("target"), gain.alias("gain")
    )
    return moves.filter(F.col("gain") > 0)


def _resolve_move_conflicts(
    proposals: DataFrame, neighbours: DataFrame, layout: _ShardLayout
) -> DataFrame:
    """Defer the higher-degree node when two neighbours both propose a move, so they cannot swap shards forever."""
    proposers = proposals.select("node", F.col("degree").alias("fact_rows"))
    proposer_edges = layout.compact(
        lookup_join(neighbours, proposers, ["node"], key_sizes=proposers)
    )
    degree_diff = F.col("other_degree") - F.col("fact_rows")
    defer_other = (degree_diff > 0) | (degree_diff == 0) & (
        F.col("other") > F.col("node")
    )
    deferred = (
        proposer_edges.filter(defer_other)
        .select(F.col("other").alias("node"))
        .distinct()
    )
    return proposals.join(layout.compact(deferred), "node", "left_anti")
