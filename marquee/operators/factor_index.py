"""Approximate nearest neighbours of factor vectors, from an inverted-file index.

Comparing all vectors takes work that grows with the square of their number. Here
k-means splits them into lists, each vector lies in one list, and a search compares
it only with the lists whose centres are nearest. Lists are scored in the same
bounded blocks as the exact way, so one that holds most of the vectors is still
spread over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.scoring import (
    CANDIDATE_BLOCK_ROWS, CANDIDATE_RUN, QUERY_BLOCK_ROWS, QUERY_PART, best_in_cells, blocked_top_k, pack_blocks,
    unit_vectors,
)
from marquee.sources.workspace import materialize

#: Most lists of an index; their centres and sizes are small enough to broadcast.
MOST_LISTS = 4096
#: Vectors for every list that the centres are fitted on; all vectors are indexed.
FITTED_PER_LIST = 256
#: Queries compared with every vector to learn how many lists a search needs.
TRIED_QUERIES = 1024


@dataclass(frozen=True)
class FactorIndex:
    """Unit vectors (id, features, list) and the centres of their lists (id, features)."""

    vectors: DataFrame
    centres: DataFrame
    rank: int


def _nearest_lists(vectors: DataFrame, centres: DataFrame, n: int, rank: int) -> DataFrame:
    """Every vector once for each of the ``n`` lists with the nearest centres, which ``place`` counts from 1.

    |v - c|^2 is least where v.c - |c|^2 / 2 is greatest, which is a dot product of (v, 1) and (c, -|c|^2 / 2).
    """
    half = F.aggregate("features", F.lit(0.0), lambda total, x: total - x * x / 2)
    places = blocked_top_k(vectors.select("id", F.concat("features", F.array(F.lit(1.0))).alias("features")),
                           centres.select("id", F.concat("features", F.array(half)).alias("features")), n, rank=rank + 1)
    return vectors.join(places.select(F.col("qid").alias("id"), F.col("cid").alias("list"),
                                      F.col("rank").alias("place")), "id")


def _sampled(vectors: DataFrame, share: float) -> DataFrame:
    spread = 1 << 30
    return vectors.filter(F.pmod(F.xxhash64("id"), F.lit(spread)) < int(min(1.0, share) * spread))


def build_index(vectors: DataFrame, rank: int, lists: int | None = None, seed: int = 42) -> FactorIndex:
    """Index vectors (id, features) by direction, in as many lists as the root of their number unless told.

    All-zero vectors have no direction and are left out.
    """
    unit = materialize(unit_vectors(vectors.select("id", "features")))
    n = unit.count()
    lists = min(lists or round(n ** 0.5), MOST_LISTS, n)
    if lists < 2:
        centres = [(0, [0.0] * rank)]
    else:
        sample = _sampled(unit, FITTED_PER_LIST * lists / n)
        model = KMeans(k=lists, maxIter=10, seed=seed).fit(sample.select(array_to_vector("features").alias("features")))
        centres = [(i, c.tolist()) for i, c in enumerate(model.clusterCenters())]
    table = vectors.sparkSession.createDataFrame(centres, "id long, features array<double>")
    return FactorIndex(materialize(_nearest_lists(unit, table, 1, rank).drop("place")), table, rank)


def lists_needed(index: FactorIndex, k: int, recall: float) -> int:
    """How many lists a search has to compare to find a share ``recall`` of the ``k`` nearest other vectors.

    Takes some of the indexed vectors as queries, finds their neighbours among all
    vectors, and looks how far down each query's order of lists these lie.
    """
    lists, n = index.centres.count(), index.vectors.count()
    if lists < 2 or n < 2:
        return 1
    tried = materialize(_sampled(index.vectors.select("id", "features"), TRIED_QUERIES / n))
    exact = blocked_top_k(tried, index.vectors, k, rank=index.rank, cosine=True, exclude_self=True)
    order = _nearest_lists(tried, index.centres, lists, index.rank).select(F.col("id").alias("qid"), "list", "place")
    depth = (exact.join(index.vectors.select(F.col("id").alias("cid"), "list"), "cid").join(order, ["qid", "list"])
             .agg(F.percentile("place", recall).alias("p")).first().p)
    return lists if depth is None else math.ceil(depth)


def _blocks_per_list(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    return vectors.groupBy("list").agg(F.ceil(F.count("*") / rows).cast("long").alias(name))


def search(index: FactorIndex, queries: DataFrame, k: int, probes: int, exclude_self: bool = False) -> DataFrame:
    """The ``k`` indexed vectors closest by cosine to each query (id, features), as (qid, cid, score, rank).

    Only the ``probes`` nearest lists are compared; with as many probes as lists
    the answer is exact. Ties go to the lower id. ``exclude_self`` drops qid == cid.
    """
    asked = materialize(_nearest_lists(unit_vectors(queries.select("id", "features")), index.centres, probes, index.rank))
    sizes = F.broadcast(_blocks_per_list(asked, QUERY_BLOCK_ROWS, "query_blocks")
                        .join(_blocks_per_list(index.vectors, CANDIDATE_BLOCK_ROWS, "blocks"), "list")
                        .withColumn("parts", F.ceil(F.col("query_blocks") / QUERY_PART))
                        .withColumn("runs", F.ceil(F.col("blocks") / CANDIDATE_RUN)))
    place, none = F.struct("list", "parts", "runs"), F.lit(None)

    def cell(part: Column, run: Column) -> Column:
        return ((F.col("grp.list") * (1 << 20) + part) * (1 << 20) + run).alias("cell")

    def packed(vectors: DataFrame, blocks: str, copies: str) -> DataFrame:
        return (pack_blocks(vectors.join(sizes, "list"), "id", F.col(blocks), "double", place)
                .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"grp.{copies}") - 1))))

    def rows(blocks: DataFrame, where: Column, phase: int, query_block: Column) -> DataFrame:
        return blocks.select(where, F.lit(phase).alias("phase"), "blk", F.lit(1).alias("step"),
                             query_block.cast("long").alias("q_blk"), none.cast("string").alias("grp"), "ids", "vec",
                             none.cast("array<long>").alias("other"))

    asking = packed(asked, "query_blocks", "runs")
    stored = packed(index.vectors, "blocks", "parts")
    cells = (rows(asking, cell(F.col("blk") % F.col("grp.parts"), F.col("copy")), 0, F.col("blk"))
             .union(rows(stored, cell(F.col("copy"), F.col("blk") % F.col("grp.runs")), 1, none)))
    return best_in_cells(cells.repartition("cell").sortWithinPartitions("cell", "phase", "blk", "step"),
                         k, index.rank, "double", exclude_self)
