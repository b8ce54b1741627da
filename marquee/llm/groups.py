"""Links between rows: comparing the members of groups in bounded blocks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import cut_lineage

#: Links of an id from which it counts as a hub, and hubs that there may be at most.
HUB_LINKS, MOST_HUBS = 500, 50_000


def comparison_units(rows: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Deal the rows of every group to units in which they meet.

    A group up to ``limit`` in summed ``weight`` is one unit. A larger one is
    dealt into blocks by row id, and every pair of its blocks is a unit, so any
    two members still meet while no unit outgrows one task. Rows come sorted by
    the added column ``unit``.
    """
    # at most one row for every ``limit`` of weight: small enough to broadcast at any scale
    large = (rows.groupBy(key).agg(F.sum(weight).alias("total")).where(F.col("total") > limit)
             .select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks")))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    return (rows.join(F.broadcast(large), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("unit", F.xxhash64(key, F.least("own", other), F.greatest("own", other)))
            .drop(key, "blocks", "own", "other")
            .repartition("unit").sortWithinPartitions("unit"))


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never end inside a unit."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        units = batch.column("unit").to_numpy()
        last = int(np.searchsorted(units, units[-1]))
        if last > 0 or held and held[-1].column("unit")[-1].as_py() != units[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join the same members as all similar pairs among ``n`` members would.

    ``similar(i, others)`` tells which others are similar to member i. A pair is
    tested unless its members are already joined, so no link is missed, while
    at most n - 1 links come out.
    """
    label = np.arange(n)
    for i in range(n):
        others = np.flatnonzero(label != label[i])
        if len(others) == 0:
            return
        hits = others[similar(i, others)]
        if len(hits):
            joined, first = np.unique(label[hits], return_index=True)
            for j in hits[first]:
                yield i, int(j)
            label[np.isin(label, joined)] = label[i]


def _edge_state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"),
                    F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("h")).first()
    return row.n, row.h


def _beside_least(edges: DataFrame, n_edges: int) -> DataFrame:
    """Every edge (a, b) beside m, the smallest of a and all its neighbours.

    Ids with a large share of the edges, of which there can only be few, are joined
    by broadcast, so their edges stay spread over all tasks.
    """
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > max(HUB_LINKS, 2 * n_edges // MOST_HUBS)).select("a", "m"))
    others = edges.join(hubs.select("a"), "a", "left_anti").join(least.select("a", "m"), "a")
    return edges.join(hubs, "a").union(others)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that ``links`` (a, b) names: (id, component), the smallest id reachable.

    Alternates two steps until nothing changes: each id's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. Trees flatten
    into stars in a number of passes that grows with the logarithm of the ids,
    also along chains. Every pass is a partial aggregate and a join, checkpointed.
    """
    edges = cut_lineage(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _edge_state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_beside_least(both, state[0]).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(small_least, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct("a", F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = cut_lineage(small)
        before, state = state, _edge_state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
