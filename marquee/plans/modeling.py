"""Split, train, evaluate: the factor-model jobs.

The trained model of a data folder is stored under the shared checkpoint
folder, keyed by the input's size and modification time and by the
hyperparameters; later jobs (scoring, lists, neighbours) load it instead of
refitting, and serving can load the saved MLlib model.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import pair_hash
from marquee.operators import model as m
from marquee.operators import ranking
from marquee.operators import recommend as rec
from marquee.operators import split as splits
from marquee.operators.intervals import gain_intervals
from marquee.operators.model import AlsParams
from marquee.operators.neighbours import neighbour_predictions
from marquee.operators.scoring import blocked_top_k
from marquee.plans import common
from marquee.plans.common import CLEAN_RATINGS_CTE, HASH_SPLIT_CTE, with_views
from marquee.sources import registry
from marquee.sources.results import publish, read_results
from marquee.sources.tables import table_path
from marquee.sources.workspace import materialize, checkpoint_root, input_fingerprint, job_folder

DEFAULT_PARAMS = AlsParams()
SPLIT_VIEWS = with_views(CLEAN_RATINGS_CTE, HASH_SPLIT_CTE)


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with a reproducible 80/20 train flag from a hash of the pair."""
    return common.hash_split(spark, data_dir)


HASH_SPLIT_SQL = SPLIT_VIEWS + "SELECT * FROM hash_split"


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with a seeded Bernoulli 80/20 train flag."""
    return splits.random_split(common.clean_ratings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 80/20 split in pair-hash order that keeps every user on the train side."""
    return splits.stratified_split(common.clean_ratings(spark, data_dir))


STRATIFIED_SPLIT_SQL = with_views(CLEAN_RATINGS_CTE) + """,
h AS (SELECT user_id, movie_id, rating,
             CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
      FROM clean_ratings)
SELECT user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY h, movie_id) <= (count(*) OVER (PARTITION BY user_id) * 80 + 99) // 100 AS is_train
FROM h
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage on each side of the hash split."""
    return splits.split_summary(common.hash_split(spark, data_dir))


SPLIT_SUMMARY_SQL = SPLIT_VIEWS + """
SELECT s.side, count(h.is_train) AS rows, count(h.is_train) * 100.0 / (SELECT count(*) FROM hash_split) AS pct
FROM (VALUES ('train', true), ('test', false)) s(side, flag) LEFT JOIN hash_split h ON h.is_train = s.flag
GROUP BY s.side
"""


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows the trained model cannot score: their user or movie has no train row."""
    return splits.cold_start_rows(common.hash_split(spark, data_dir))


COLD_START_ROWS_SQL = SPLIT_VIEWS + """
SELECT user_id, movie_id,
       user_id NOT IN (SELECT user_id FROM hash_split WHERE is_train) AS cold_user,
       movie_id NOT IN (SELECT movie_id FROM hash_split WHERE is_train) AS cold_movie
FROM hash_split
WHERE NOT is_train AND (user_id NOT IN (SELECT user_id FROM hash_split WHERE is_train)
                        OR movie_id NOT IN (SELECT movie_id FROM hash_split WHERE is_train))
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the global-mean, user-mean, item-mean and random predictors on the scorable test rows."""
    split = common.hash_split(spark, data_dir)
    return m.baseline_metrics(split.filter("is_train"), splits.scorable_test(split))


BASELINE_METRICS_SQL = SPLIT_VIEWS + """,
train AS (SELECT * FROM hash_split WHERE is_train),
scored AS (SELECT * FROM hash_split WHERE NOT is_train AND user_id IN (SELECT user_id FROM train)
                                      AND movie_id IN (SELECT movie_id FROM train)),
um AS (SELECT user_id, avg(rating) AS p FROM train GROUP BY user_id),
im AS (SELECT movie_id, avg(rating) AS p FROM train GROUP BY movie_id),
p AS (SELECT s.rating, (SELECT avg(rating) FROM train) AS p_global, um.p AS p_user, im.p AS p_item,
             1 + 4 * CAST(('0x' || substr(md5('7:' || CAST(s.user_id AS VARCHAR) || ':' || CAST(s.movie_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS p_random
      FROM scored s JOIN um USING (user_id) JOIN im USING (movie_id)),
e AS (SELECT 'global_mean' AS predictor, p_global - rating AS e, rating FROM p
      UNION ALL SELECT 'user_mean', p_user - rating, rating FROM p
      UNION ALL SELECT 'item_mean', p_item - rating, rating FROM p
      UNION ALL SELECT 'random_uniform', p_random - rating, rating FROM p)
SELECT predictor, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(rating) > 0 THEN 1 - avg(e * e) / var_pop(rating) END AS r2, count(*) AS rows
FROM e GROUP BY predictor
"""


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained users, trained movies, rank and parameter count of the factor model."""
    return m.model_summary(common.hash_split(spark, data_dir).filter("is_train"), DEFAULT_PARAMS.rank)


MODEL_SUMMARY_SQL = SPLIT_VIEWS + """
SELECT count(DISTINCT user_id) AS num_user_factors, count(DISTINCT movie_id) AS num_item_factors, 20 AS rank,
       (count(DISTINCT user_id) + count(DISTINCT movie_id)) * 20 AS num_params
FROM hash_split WHERE is_train
"""


def fixed_train(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Train rows written once to the shared checkpoint folder.

    Fitting reads its input several times; a reliable checkpoint computes
    the split once and fixes its partitioning, so refits see the same rows in
    the same order and executor loss never re-derives them.
    """
    checkpoint_root(spark)
    return materialize(split.filter("is_train").select("user_id", "movie_id", "rating"))


def _model_location(spark: SparkSession, data_dir: str, params: AlsParams) -> str:
    """The folder of the model trained on the hash split's train side, fitted once per input and parameters."""
    return _stored_fit(spark, data_dir, "als_model", params, lambda: fixed_train(spark, common.hash_split(spark, data_dir)))


def _stored_fit(spark: SparkSession, data_dir: str, job: str, params: AlsParams, train: Callable[[], DataFrame]) -> str:
    """The folder of the model that ``job`` fits on the rows of ``train``, with its ids; fitted unless it is stored."""
    ratings = table_path(data_dir, "movie_ratings")
    folder = job_folder(spark, job, ratings, input_fingerprint(spark, ratings), params.key())
    location = registry.latest(spark, folder)
    if location is None:
        prepared = m.prepare_als_input(train())
        model, uf, mf, _ = m.fit_prepared(prepared, params)
        location = registry.new_location(folder)
        model.save(f"{location}/als")
        for name, table in (("user_ids", prepared.users), ("movie_ids", prepared.movies),
                            ("user_factors", uf), ("movie_factors", mf)):
            table.write.parquet(f"{location}/{name}")
        registry.register(spark, folder, location)
    return location


def trained_factors(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> tuple[DataFrame, DataFrame]:
    """(user_factors, movie_factors) of the trained model, keyed by user_id and movie_id."""
    return _stored_factors(spark, _model_location(spark, data_dir, params))


def _stored_factors(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{location}/user_factors"), spark.read.parquet(f"{location}/movie_factors")


def saved_model(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS
                ) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The trained MLlib model with the ids behind its indices: (user_id, u) and (movie_id, m)."""
    location = _model_location(spark, data_dir, params)
    return (ALSModel.load(f"{location}/als"), spark.read.parquet(f"{location}/user_ids"),
            spark.read.parquet(f"{location}/movie_ids"))


def als_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factor vectors of the model trained on the hash split (stored with the MLlib model)."""
    uf, mf = trained_factors(spark, data_dir)
    return m.factor_table(uf, mf)


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained model for the scorable test rows; cold rows are dropped, not scored."""
    uf, mf = trained_factors(spark, data_dir)
    test = common.hash_split(spark, data_dir).filter(~F.col("is_train")).select("user_id", "movie_id", "rating")
    return m.predict(test, uf, mf).select("user_id", "movie_id", "rating", "prediction")


def als_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of the trained model on held-out rows, with rows scored and dropped."""
    split = common.hash_split(spark, data_dir)
    uf, mf = trained_factors(spark, data_dir)
    test = split.filter(~F.col("is_train")).select("user_id", "movie_id", "rating")
    scored = m.error_metrics(m.predict(test, uf, mf))
    dropped = splits.cold_start_rows(split).agg(F.count(F.lit(1)).alias("dropped"))
    return scored.crossJoin(dropped).select("rmse", "mae", "r2", "rows", "dropped")


def backtest_by_month(spark: SparkSession, data_dir: str, months: int = 6, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """How fast a model in service ages: fit on the past, save the model, measure its error in each later month.

    The latest months with ratings are the test; everything else is the past. Ratings
    of users or movies that the past doesn't know are counted as cold.
    """
    past, test, uf, mf = _fitted_on_past(spark, data_dir, months, params)
    return m.errors_by_group(test, uf, mf, past.agg(F.avg("rating").alias("mean_rating")), "month")


def _fitted_on_past(spark: SparkSession, data_dir: str, months: int, params: AlsParams
                    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The ratings outside the latest ``months`` months, those inside, and the factors of the model saved for the former."""
    split = materialize(splits.split_latest_months(common.clean_ratings(spark, data_dir), months))
    past = split.filter("test_month IS NULL").select("user_id", "movie_id", "rating")
    test = split.filter("test_month IS NOT NULL").select("user_id", "movie_id", "rating", F.col("test_month").alias("month"))
    if past.isEmpty():
        uf, mf = (spark.createDataFrame([], f"{key} long, features array<float>") for key in ("user_id", "movie_id"))
    else:
        uf, mf = _stored_factors(spark, _stored_fit(spark, data_dir, f"backtest_{months}", params, lambda: past))
    return past, test, uf, mf


def promote_model(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly retraining: hold a candidate against the model in service, and publish the lists of the better one.

    The model in service knows nothing of the latest six months, the candidate
    only leaves out the latest one. Both are scored on that month's ratings whose
    user and movie both models know. Without any, or on a tie, the model in
    service stays. Its lists, or the candidate's, become the newest
    ``all_recommendations`` table under the folder ``promoted_lists``.
    """
    old_past, _, *old = _fitted_on_past(spark, data_dir, 6, params)
    new_past, test, *new = _fitted_on_past(spark, data_dir, 1, params)
    shared = test.select("user_id", "movie_id", "rating")
    for users, movies in (old, new):
        shared = shared.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
    shared = materialize(shared)

    def errors(name: str, past: DataFrame, factors: list[DataFrame]) -> DataFrame:
        e = F.col("prediction").cast("double") - F.col("rating")
        # decimals add up to the same figure in any order, so a second run gives the same rows
        return (m.predict(shared, *factors)
                .agg(F.count(F.lit(1)).alias("scored"), F.sqrt(F.avg((e * e).cast("decimal(20,12)")).cast("double")).alias("rmse"),
                     F.avg(F.abs(e).cast("decimal(20,12)")).cast("double").alias("mae"))
                .crossJoin(past.agg(F.count(F.lit(1)).alias("train_rows")))
                .select(F.lit(name).alias("model"), "train_rows", "scored", "rmse", "mae"))

    compared = materialize(errors("in_service", old_past, old).union(errors("candidate", new_past, new)))
    rmse = {r.model: r.rmse for r in compared.collect()}
    better = "candidate" if rmse["candidate"] is not None and rmse["candidate"] < rmse["in_service"] else "in_service"
    lists = rec.recommend_top_n(*(new if better == "candidate" else old), common.items(spark, data_dir), 10, params.rank)
    publish(spark, job_folder(spark, "promoted_lists", data_dir), {"all_recommendations": lists})
    return compared.withColumn("published", F.col("model") == better)


def item_neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the scorable test ratings from the same user's ratings of similar movies.

    The predictions are written together with ``predictor_errors``, which holds
    their errors beside those of the factor model on the same rows.
    """
    split = common.hash_split(spark, data_dir)
    train = fixed_train(spark, split)
    found = materialize(neighbour_predictions(train, materialize(splits.scorable_test(split))))
    by_factors = m.predict(found.drop("prediction"), *trained_factors(spark, data_dir))
    errors = [m.error_metrics(rows).select(F.lit(name).alias("predictor"), "rmse", "mae", "rows")
              for name, rows in (("item_neighbours", found), ("factor_model", by_factors))]
    folder = job_folder(spark, "item_neighbours", data_dir)
    publish(spark, folder, {"predictions": found, "predictor_errors": _union(errors)})
    return read_results(spark, folder)["predictions"]


ITEM_NEIGHBOUR_PREDICTIONS_SQL = SPLIT_VIEWS + """,
train AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY movie_id) AS d,
                 avg(rating) OVER (PARTITION BY movie_id) AS mean FROM hash_split WHERE is_train),
movies AS (SELECT movie_id, any_value(mean) AS mean, sum(d * d) AS q FROM train GROUP BY movie_id),
test AS (SELECT user_id, movie_id, rating FROM hash_split
         WHERE NOT is_train AND user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)),
pairs AS (SELECT a.movie_id AS i, b.movie_id AS j, sum(a.d * b.d) AS s FROM train a JOIN train b USING (user_id) GROUP BY 1, 2),
alike AS (SELECT i, j, CASE WHEN x.q > 0 AND y.q > 0 THEN s / sqrt(x.q * y.q) ELSE 0 END AS sim
            FROM pairs JOIN movies x ON x.movie_id = i JOIN movies y ON y.movie_id = j),
sums AS (SELECT t.user_id, t.movie_id, sum(sim * r.d) AS n, sum(abs(sim)) AS d, count(*) AS neighbours
         FROM test t JOIN train r USING (user_id) JOIN alike ON i = t.movie_id AND j = r.movie_id GROUP BY 1, 2)
SELECT t.user_id, t.movie_id, t.rating, mean + coalesce(n, 0) / (0.1 + coalesce(d, 0)) AS prediction,
       coalesce(neighbours, 0) AS neighbours
FROM test t JOIN movies USING (movie_id) LEFT JOIN sums USING (user_id, movie_id)
"""


def model_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% ranges of the model's test RMSE and of its gain over each simple predictor, on the same test rows."""
    split = common.hash_split(spark, data_dir)
    scored = m.predict(m.baseline_predictions(split.filter("is_train"), splits.scorable_test(split)),
                       *trained_factors(spark, data_dir))
    predictors = {"als": "prediction", "global_mean": "p_global", "user_mean": "p_user", "item_mean": "p_item",
                  "random_uniform": "p_random"}
    return gain_intervals(scored, "rating", {name: F.col(c).cast("double") for name, c in predictors.items()},
                          ["user_id", "movie_id"])


def ranking_metrics(spark: SparkSession, data_dir: str, n: int = 10, liked: float = 4) -> DataFrame:
    """Precision, recall and NDCG of the model's top-``n`` lists on held-out ratings, beside lists of the most-rated movies.

    Candidates are the trained movies of the catalogue that the user hasn't rated in
    training; the relevant ones are those rated ``liked`` or better in the test rows.
    Only users with a relevant movie are scored.
    """
    split = common.hash_split(spark, data_dir)
    train = split.filter("is_train").select("user_id", "movie_id")
    uf, mf = trained_factors(spark, data_dir)
    candidates = mf.join(common.items(spark, data_dir).select("movie_id"), "movie_id", "left_semi")
    relevant = materialize(split.filter(~F.col("is_train") & (F.col("rating") >= liked)).select("user_id", "movie_id")
                           .join(uf.select("user_id"), "user_id", "left_semi")
                           .join(candidates.select("movie_id"), "movie_id", "left_semi"))
    users = relevant.select("user_id").distinct()
    scored = blocked_top_k(rec.for_users(uf, users).withColumnRenamed("user_id", "id"),
                           candidates.withColumnRenamed("movie_id", "id"), n, rank=DEFAULT_PARAMS.rank,
                           exclude=rec.for_users(train, users).toDF("qid", "cid"))
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    popular = ranking.popular_lists(users, train, counts.join(candidates, "movie_id", "left_semi"), n)
    by_model = ranking.list_quality(scored.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id")),
                                    relevant, n)
    by_count = ranking.list_quality(popular, relevant, n).drop("users")
    return by_model.crossJoin(by_count.toDF(*(f"popular_{c}" for c in by_count.columns)))


# Independent refits submitted to the cluster at the same time.
PARALLEL_FITS = 4


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def convergence_curve(spark: SparkSession, data_dir: str, max_iterations: int = 15) -> DataFrame:
    """Measured train and test RMSE after each iteration count 1..max_iterations.

    MLlib exposes no per-iteration state, so each count is a refit with the
    same seed on one prepared, written copy of the train rows. The refits are
    independent and run as concurrent Spark jobs.
    """
    split = common.hash_split(spark, data_dir)
    train = fixed_train(spark, split)
    prepared = m.prepare_als_input(train)
    test = materialize(splits.scorable_test(split))

    def point(k: int) -> DataFrame:
        _, uf, mf, _ = m.fit_prepared(prepared, replace(DEFAULT_PARAMS, max_iter=k))
        uf, mf = materialize(uf), materialize(mf)
        tr = m.error_metrics(m.predict(train, uf, mf)).select(F.col("rmse").alias("train_rmse"))
        te = m.error_metrics(m.predict(test, uf, mf)).select(F.col("rmse").alias("test_rmse"))
        return materialize(tr.crossJoin(te).select(F.lit(k).alias("iterations"), "train_rmse", "test_rmse"))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        rows = list(pool.map(point, range(1, max_iterations + 1)))
    return _union(rows)


# The grid of the validation search: ranks and regularisation values.
TUNE_RANKS = (10, 20, 40)
TUNE_REGS = (0.01, 0.1, 1.0)


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE over the rank x reg_param grid, with the best point marked.

    Train rows are split again by a pair hash with another seed; test rows are
    never used. Grid points are fitted as concurrent Spark jobs.
    """
    split = common.hash_split(spark, data_dir).filter("is_train")
    inner = split.withColumn("is_train", pair_hash(43, F.col("user_id"), F.col("movie_id")) % 100 >= 20)
    prepared = m.prepare_als_input(fixed_train(spark, inner))
    val = materialize(splits.scorable_test(inner))

    def point(rank_reg: tuple[int, float]) -> DataFrame:
        rank, reg = rank_reg
        _, uf, mf, _ = m.fit_prepared(prepared, replace(DEFAULT_PARAMS, rank=rank, reg_param=reg))
        uf, mf = materialize(uf), materialize(mf)
        met = m.error_metrics(m.predict(val, uf, mf))
        return materialize(met.select(F.lit(rank).alias("rank"), F.lit(float(reg)).alias("reg_param"),
                                      F.col("rmse").alias("val_rmse"), F.col("rows").alias("val_rows")))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        grid = _union(list(pool.map(point, [(r, g) for r in TUNE_RANKS for g in TUNE_REGS])))
    best = grid.orderBy("val_rmse", "rank", "reg_param").limit(1).select("rank", "reg_param", F.lit(True).alias("best"))
    out = grid.join(best, ["rank", "reg_param"], "left")
    return out.select("rank", "reg_param", "val_rmse", "val_rows", F.coalesce("best", F.lit(False)).alias("best"))
