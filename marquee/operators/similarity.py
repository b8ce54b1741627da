"""Co-recommendation: movies that appear together in stored lists.

Each stored list holds at most a fixed number of movies, so the self-join on
user_id emits a bounded number of pairs per user (n * (n - 1)); co-occurrence
counts are then plain aggregates with map-side combining, which keeps a very
popular seed from reaching one reducer as raw pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import similarity_pct
from marquee.operators.topk import top_per_group
from marquee.sources.workspace import materialize

# Pairs that one task forms and counts, at some 70 bytes of memory each.
TASK_PAIRS = 2_000_000


def item_audience(lists: DataFrame) -> DataFrame:
    """Number of users whose list contains each movie (a list holds a movie once)."""
    return lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("audience"))


def item_audience_members(lists: DataFrame) -> DataFrame:
    """The (movie, user, rank) rows behind each movie's audience."""
    return lists.select("movie_id", "user_id", "rank")


def co_recommended(lists: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Per (seed, movie): co_count, avg_score and similarity_pct, plus title and genre.

    ``seeds`` (movie_id) restricts the seeds before any pair is built.
    """
    lists = materialize(lists.select("user_id", "movie_id", "score", "title", "primary_genre"))
    seed_rows = lists.select("user_id", F.col("movie_id").alias("seed_movie_id"))
    if seeds is not None:
        seed_rows = seed_rows.join(seeds.select(F.col("movie_id").alias("seed_movie_id")).distinct(),
                                   "seed_movie_id", "left_semi")
    audience = seed_rows.groupBy("seed_movie_id").agg(F.count(F.lit(1)).alias("_n"))
    # a list forms many more pairs than it has rows, so tasks are sized by the pairs
    size = F.col("count")
    formed = lists.groupBy("user_id").count().agg(F.sum(size * (size - 1))).first()[0] or 0
    tasks = max(lists.sparkSession.sparkContext.defaultParallelism, math.ceil(formed / TASK_PAIRS))
    pairs = seed_rows.repartition(tasks, "user_id").join(lists.repartition(tasks, "user_id"), "user_id").filter(F.col("movie_id") != F.col("seed_movie_id"))
    co = pairs.groupBy("seed_movie_id", "movie_id").agg(
        F.count(F.lit(1)).alias("co_count"), F.avg("score").alias("avg_score"),
        F.any_value("title").alias("title"), F.any_value("primary_genre").alias("primary_genre"))
    out = co.join(audience, "seed_movie_id")
    return out.withColumn("similarity_pct", similarity_pct(F.col("co_count"), F.col("_n"))).drop("_n")


def top_co_recommended(co: DataFrame, n: int) -> DataFrame:
    """The ``n`` candidates per seed with most co-occurrences (ties to the lower id)."""
    return top_per_group(co, ["seed_movie_id"], [F.desc("co_count"), F.asc("movie_id")], n, rank_col="position")


def similar_items_all(lists: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` co-recommended movies for every seed, with the similarity percentage."""
    top = top_co_recommended(co_recommended(lists), n)
    return top.select("seed_movie_id", "position", "movie_id", "co_count", "avg_score", "similarity_pct")


def similar_items_notebook(lists: DataFrame, n: int = 15) -> DataFrame:
    """Top-``n`` co-recommended movies for every seed, with mean score."""
    top = top_co_recommended(co_recommended(lists), n)
    return top.select("seed_movie_id", "position", "movie_id", "co_count", "avg_score")


def similar_items_for_requests(resolved: DataFrame, lists: DataFrame, n: int = 10) -> DataFrame:
    """Answer resolved similar-movie requests (request_id, movie_id) from the stored lists."""
    seeds = resolved.filter(F.col("movie_id").isNotNull()).select("request_id", F.col("movie_id").alias("seed_movie_id"))
    top = top_co_recommended(co_recommended(lists, seeds.select(F.col("seed_movie_id").alias("movie_id"))), n)
    out = seeds.join(top, "seed_movie_id")
    return out.select("request_id", "seed_movie_id", "position", "movie_id", "title", "primary_genre", "co_count",
                      "avg_score", "similarity_pct")
