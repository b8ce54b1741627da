"""Explicit-feedback matrix factorisation (MLlib ALS) and its evaluation.

MLlib's ALS needs 32-bit ids, so 64-bit user and movie ids go through a dense
index (see :func:`dense_index`), never through a hash that could collide.
Factors are returned keyed by the 64-bit ids.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import pair_hash
from marquee.operators.numbering import dense_ids
from marquee.sources.workspace import materialize


@dataclass(frozen=True)
class AlsParams:
    rank: int = 20
    max_iter: int = 15
    reg_param: float = 0.1
    seed: int = 42
    implicit: bool = False

    def key(self) -> str:
        return f"r{self.rank}_i{self.max_iter}_l{self.reg_param}_s{self.seed}_{'imp' if self.implicit else 'exp'}"


def dense_index(ids: DataFrame, id_col: str, existing: DataFrame | None = None) -> DataFrame:
    """(id, idx) for the distinct ids of ``ids`` that ``existing`` lacks.

    New ids get the next unused indices after those in ``existing`` (id, idx),
    so extending an index never renumbers an old id and no two ids share one.
    """
    distinct = ids.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    start = 0
    if existing is not None:
        distinct = distinct.join(existing.select("id"), "id", "left_anti")
        top = existing.agg(F.max("idx")).collect()[0][0]
        start = 0 if top is None else top + 1
    return dense_ids(distinct, "id", "idx", start).select("id", F.col("idx").cast("int").alias("idx"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


# Ratings that one block holds at most, at some ten bytes each, once there are more than FEW_BLOCKS.
BLOCK_RATINGS = 40_000_000
FEW_BLOCKS = 6


def als_blocks(rows: int) -> int:
    """MLlib block count for ``rows`` ratings: as few as memory allows, but enough to share the work.

    Every iteration sends a vector once to each block that has a rating of it, so
    what is shuffled grows with the number of blocks as well as with the input.
    MLlib seeds the factors block by block, so the count depends on the input
    alone and the same ratings give the same model on any machine.
    """
    return max(1, min(FEW_BLOCKS, math.ceil(math.sqrt(rows) / 100)), math.ceil(rows / BLOCK_RATINGS))


@dataclass(frozen=True)
class AlsInput:
    """Train rows with dense indices, ready for MLlib, and the index tables."""

    indexed: DataFrame  # u, m, rating
    users: DataFrame  # user_id, u
    movies: DataFrame  # movie_id, m
    rows: int


def prepare_als_input(train: DataFrame) -> AlsInput:
    """Index (user_id, movie_id, rating) rows densely and write them once.

    Refits (iteration counts, parameter grids) reuse one prepared input, so
    indices and rows are computed once and every fit sees the same rows.
    """
    rows = train.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    users = materialize(dense_index(rows, "user_id").withColumnRenamed("id", "user_id").withColumnRenamed("idx", "u"))
    movies = materialize(dense_index(rows, "movie_id").withColumnRenamed("id", "movie_id").withColumnRenamed("idx", "m"))
    indexed = materialize(rows.join(users, "user_id").join(movies, "movie_id").select("u", "m", "rating"))
    return AlsInput(indexed, users, movies, indexed.count())


def fit_prepared(prepared: AlsInput, params: AlsParams = AlsParams(), blocks: int | None = None
                 ) -> tuple[ALSModel, DataFrame, DataFrame, float]:
    """Fit ALS on a prepared input; factors come back keyed by the 64-bit ids."""
    if blocks is None:
        blocks = als_blocks(prepared.rows)
    als = ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param, seed=params.seed,
              implicitPrefs=params.implicit, userCol="u", itemCol="m", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=False, numUserBlocks=blocks, numItemBlocks=blocks)
    started = time.perf_counter()
    model = als.fit(prepared.indexed)
    seconds = time.perf_counter() - started
    uf = model.userFactors.join(prepared.users, F.col("id") == F.col("u")).select("user_id", "features")
    mf = model.itemFactors.join(prepared.movies, F.col("id") == F.col("m")).select("movie_id", "features")
    return model, uf, mf, seconds


def fit_als(train: DataFrame, params: AlsParams = AlsParams(), blocks: int | None = None
            ) -> tuple[ALSModel, DataFrame, DataFrame, float]:
    """Fit ALS on (user_id, movie_id, rating) rows.

    Returns the MLlib model, user factors (user_id, features), movie factors
    (movie_id, features) and the fit time in seconds (the fit alone, on
    prepared input). ``blocks`` sets MLlib's user and item block counts; by
    default it follows the input size.
    """
    return fit_prepared(prepare_als_input(train), params, blocks)


def factor_table(user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Both factor sets as one table: side ('user' or 'movie'), id, features."""
    return (user_factors.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
            .unionByName(movie_factors.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")))


def predict(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Score (user_id, movie_id) rows by the dot product of their factors.

    Inner joins drop pairs whose user or movie has no factors (cold start), so
    no row is ever scored as null or NaN. The score is not clamped.
    """
    joined = (pairs.join(user_factors.withColumnRenamed("features", "_uf"), "user_id")
                   .join(movie_factors.withColumnRenamed("features", "_mf"), "movie_id"))
    return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_mf")).cast("float")).drop("_uf", "_mf")


def error_metrics(pred: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse, mae, r2 and rows, in a single aggregation pass.

    r2 = 1 - mean squared error / population variance of the labels; null
    when that variance is 0.
    """
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = pred.agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                   F.var_pop(F.col(label).cast("double")).alias("var"), F.count(F.lit(1)).alias("rows"))
    return agg.select(F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"), "rows")


def errors_by_group(test: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, mean: DataFrame, group: str) -> DataFrame:
    """Per value of ``group``: test ratings, those scored and cold, and the errors over the scored ones.

    ``mean`` is a one-row table with the rating that the plain predictor always
    gives (``mean_rating``). Errors are null where nothing could be scored.
    """
    total = test.groupBy(group).agg(F.count(F.lit(1)).alias("ratings"))
    e = F.col("prediction").cast("double") - F.col("rating")
    m = F.col("mean_rating") - F.col("rating")
    errors = (predict(test, user_factors, movie_factors).crossJoin(F.broadcast(mean)).groupBy(group)
              .agg(F.count(F.lit(1)).alias("scored"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
                   F.sqrt(F.avg(m * m)).alias("mean_rmse")))
    scored = F.coalesce("scored", F.lit(0)).cast("long")
    return total.join(errors, group, "left").select(
        group, "ratings", scored.alias("scored"), (F.col("ratings") - scored).alias("cold"), "rmse", "mae", "mean_rmse")


def baseline_predictions(train: DataFrame, scored: DataFrame, random_seed: int = 7) -> DataFrame:
    """Predictions of the mean baselines and a hashed uniform draw for each scored row.

    Means are fitted on ``train``; the global mean is a one-row aggregate.
    """
    r = F.col("rating").cast("double")
    gm = train.agg(F.avg(r).alias("p_global"))
    um = train.groupBy("user_id").agg(F.avg(r).alias("p_user"))
    im = train.groupBy("movie_id").agg(F.avg(r).alias("p_item"))
    u = pair_hash(random_seed, F.col("user_id"), F.col("movie_id")).cast("double") / float(2 ** 32)
    return (scored.join(um, "user_id").join(im, "movie_id").crossJoin(F.broadcast(gm))
                  .withColumn("p_random", 1.0 + 4.0 * u))


def baseline_metrics(train: DataFrame, scored: DataFrame) -> DataFrame:
    """rmse, mae, r2 and rows of each baseline on the same scored rows, one pass."""
    p = baseline_predictions(train, scored)
    names = [("global_mean", "p_global"), ("user_mean", "p_user"), ("item_mean", "p_item"), ("random_uniform", "p_random")]
    y = F.col("rating").cast("double")
    aggs = [F.var_pop(y).alias("var"), F.count(F.lit(1)).alias("rows")]
    for name, col in names:
        e = F.col(col) - y
        aggs += [F.avg(e * e).alias(f"{name}_mse"), F.avg(F.abs(e)).alias(f"{name}_mae")]
    wide = p.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("predictor"), F.col(f"{n}_mse").alias("mse"),
                                        F.col(f"{n}_mae").alias("mae")) for n, _ in names])).alias("b")
    long = wide.select(rows, "var", "rows")
    return long.select("b.predictor", F.sqrt("b.mse").alias("rmse"), F.col("b.mae").alias("mae"),
                       F.when(F.col("var") > 0, 1 - F.col("b.mse") / F.col("var")).alias("r2"), "rows")


def model_summary(train: DataFrame, rank: int = 20) -> DataFrame:
    """Trained users, trained movies, rank and parameter count of a model fitted on ``train``."""
    counts = train.agg(F.count_distinct("user_id").alias("num_user_factors"),
                       F.count_distinct("movie_id").alias("num_item_factors"))
    return counts.select("num_user_factors", "num_item_factors", F.lit(rank).alias("rank"),
                         ((F.col("num_user_factors") + F.col("num_item_factors")) * rank).alias("num_params"))
