"""Recommendation jobs over the trained factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ranking
from marquee.operators import recommend as rec
from marquee.operators.least_squares import fit_users
from marquee.operators.stats import item_stats
from marquee.plans import common
from marquee.plans.modeling import DEFAULT_PARAMS, trained_factors
from marquee.plans.profiling import resolve_titles
from marquee.sources.results import publish, read_results
from marquee.sources.tables import read_table
from marquee.sources.workspace import fresh_folder, job_folder, materialize


def top_n_lists(spark: SparkSession, data_dir: str, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top-``n`` lists of every trained user, or only of those in ``users``, with titles and genres."""
    uf, mf = trained_factors(spark, data_dir)
    if users is not None:
        uf = rec.for_users(uf, users)
    return rec.recommend_top_n(uf, mf, common.items(spark, data_dir), n, DEFAULT_PARAMS.rank)


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 lists of every trained user, written as the all_recommendations table."""
    out = fresh_folder(spark, "all_recommendations", data_dir)
    top_n_lists(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-10 catalogued movies per trained user among movies the user never rated."""
    return unseen_lists(spark, data_dir)


def recommend_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users the model scores highest for each catalogued trained movie."""
    uf, mf = trained_factors(spark, data_dir)
    return rec.recommend_users_per_item(uf, mf, read_table(spark, data_dir, "movie_catalog"), 10, DEFAULT_PARAMS.rank)


def similar_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest trained movies by cosine of factor vectors, for every trained movie."""
    _, mf = trained_factors(spark, data_dir)
    return rec.similar_by_factors(mf, 10, DEFAULT_PARAMS.rank)


def similar_by_factor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest trained movies from an inverted-file index, for catalogues too large to compare all pairs."""
    _, mf = trained_factors(spark, data_dir)
    return rec.similar_by_factor_index(mf, 10, DEFAULT_PARAMS.rank)


def similar_by_factors_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the similar-movie requests: the ten catalogued movies closest to the seed by factor vectors."""
    _, mf = trained_factors(spark, data_dir)
    return rec.similar_for_requests(resolve_titles(spark, data_dir), mf, common.items(spark, data_dir), 10,
                                    DEFAULT_PARAMS.rank)


def list_genre_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How varied each trained user's top-10 list is."""
    return rec.genre_diversity(top_n_lists(spark, data_dir))


def rated_pairs_in_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many list rows are movies the user already rated in training."""
    train = common.hash_split(spark, data_dir).filter("is_train")
    return rec.rated_pairs_in_lists(top_n_lists(spark, data_dir), train)


def sample_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lists of the five sample users, written as the sample_recommendations table."""
    rows = top_n_lists(spark, data_dir, users=rec.sample_users(common.profiles(spark, data_dir)))
    out = fresh_folder(spark, "sample_recommendations", data_dir)
    rec.order_recs(rows).write.parquet(out)
    return spark.read.parquet(out)


def unseen_lists(spark: SparkSession, data_dir: str, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Exact top-``n`` unseen catalogued movies per trained user, or only for those in ``users`` (user_id)."""
    uf, mf = trained_factors(spark, data_dir)
    if users is not None:
        uf = rec.for_users(uf, users)
    return rec.recommend_unseen(uf, mf, common.items(spark, data_dir), common.clean_ratings(spark, data_dir),
                                n, DEFAULT_PARAMS.rank)


def varied_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unseen movies per trained user that aren't all of one genre."""
    uf, mf = trained_factors(spark, data_dir)
    return rec.varied_lists(uf, mf, common.items(spark, data_dir), common.clean_ratings(spark, data_dir), 10,
                            DEFAULT_PARAMS.rank)


def viewer_lists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-``n`` unseen movies for every viewer and rater, from the latest ratings and the saved movie vectors.

    Whoever rated a trained movie gets a vector fitted to the saved ones, so new
    ratings and new raters count without a new model; all others get the
    most-rated movies (``source`` tells which).
    """
    clean, items = common.clean_ratings(spark, data_dir), common.items(spark, data_dir)
    _, mf = trained_factors(spark, data_dir)
    raters = materialize(fit_users(clean, mf, DEFAULT_PARAMS.rank, DEFAULT_PARAMS.reg_param))
    by_factors = (rec.recommend_unseen(raters, mf, items, clean, n, DEFAULT_PARAMS.rank)
                  .withColumn("source", F.lit("factors")))
    everyone = common.profiles(spark, data_dir).select("user_id").union(clean.select("user_id")).distinct()
    counts = item_stats(clean).join(items.select("movie_id"), "movie_id", "left_semi")
    popular = (ranking.popular_lists(everyone.join(raters, "user_id", "left_anti"), clean, counts, n)
               .join(items.select("movie_id", "title", "primary_genre"), "movie_id")
               .withColumns({"source": F.lit("popular"), "predicted_rating": F.lit(None).cast("float")}))
    columns = ["user_id", "rank", "movie_id", "title", "primary_genre", "source", "predicted_rating"]
    return by_factors.select(columns).union(popular.select(columns))


def lists_for_every_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lists of every viewer as the newest ``viewer_lists`` table for the recommendation page, and read it."""
    folder = job_folder(spark, "viewer_lists", data_dir)
    publish(spark, folder, {"viewer_lists": viewer_lists(spark, data_dir)})
    return read_results(spark, folder)["viewer_lists"]


def serve_unseen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer recommendation-page requests from each user's exact unseen top 10 instead of the stored lists.

    Same rules as serving stored lists: exact primary-genre filter after the
    cut, score order, top_n (10 when null); the score is the model's prediction.
    """
    requests = rec.recommend_requests(read_table(spark, data_dir, "lookups"))
    lists = (unseen_lists(spark, data_dir, users=requests)
             .withColumn("score", F.col("predicted_rating").cast("double")))
    return rec.serve(requests, lists)
