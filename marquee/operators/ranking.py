"""Lists by popularity, and how good top-n lists are against held-out ratings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import numbered
from marquee.operators.topk import top_per_group
from marquee.sources.workspace import materialize


def _sortable(number: Column) -> Column:
    """A 64-bit integer as text that sorts like it."""
    return F.lpad(F.hex(number.bitwiseXOR(F.lit(-2 ** 63))), 16, "0")


def by_popularity(movies: DataFrame) -> DataFrame:
    """Number movies (movie_id, num_ratings) from 1, most ratings first, ties to the lower id: (movie_id, place)."""
    ordered = movies.select("movie_id", F.concat(_sortable(-F.col("num_ratings")), _sortable(F.col("movie_id"))).alias("_order"))
    return numbered(ordered, "_order", "place").select("movie_id", "place")


def popular_lists(users: DataFrame, rated: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-rated ``movies`` (movie_id, num_ratings) that each of ``users`` (user_id) hasn't rated.

    A user with m of the movies among the pairs ``rated`` (user_id, movie_id) finds
    n others within the first n + m places, so only these are looked at: the work
    grows with the ratings, not with users times movies. Returns user_id, rank, movie_id.
    """
    users = users.select("user_id").distinct()
    places = materialize(by_popularity(movies))
    seen = rated.join(users, "user_id", "left_semi").join(places, "movie_id").select("user_id", "place").distinct()
    depth = users.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")), "user_id", "left")
    reach = F.sequence(F.lit(1), (F.coalesce("m", F.lit(0)) + n).cast("int"))
    unseen = depth.select("user_id", F.explode(reach).alias("place")).join(seen, ["user_id", "place"], "left_anti")
    return top_per_group(unseen, ["user_id"], [F.asc("place")], n).join(places, "place").select("user_id", "rank", "movie_id")


def list_quality(lists: DataFrame, relevant: DataFrame, n: int = 10) -> DataFrame:
    """One row: how well ``lists`` (user_id, rank, movie_id) of length ``n`` find the ``relevant`` pairs (user_id, movie_id).

    Every user with a relevant movie counts, also one without a list. precision and
    recall are the shares of the list and of the relevant movies that are hits; ndcg
    weighs hits by 1 / log2(rank + 1) against the best order. All three are means
    over users, null without any. movies_listed counts distinct movies.
    """
    ideal = [sum(1 / math.log2(k + 1) for k in range(1, m + 1)) for m in range(1, n + 1)]
    hits = (lists.join(relevant, ["user_id", "movie_id"]).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain")))
    users = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")).join(hits, "user_id", "left")
    found = F.coalesce("hits", F.lit(0))
    best = F.element_at(F.array(*[F.lit(x) for x in ideal]), F.least("m", F.lit(n)).cast("int"))
    means = users.agg(F.count(F.lit(1)).alias("users"), F.avg(found / n).alias("precision"),
                      F.avg(found / F.col("m")).alias("recall"), F.avg(F.coalesce("gain", F.lit(0.0)) / best).alias("ndcg"))
    return means.crossJoin(lists.agg(F.count_distinct("movie_id").alias("movies_listed")))
