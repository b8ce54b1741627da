"""The end-to-end batch run and the publication of its result tables.

Load and clean the inputs, profile them, split, train the factor model,
evaluate it, write the lists and result tables, and return the run record.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import model as m
from marquee.operators import recommend as rec
from marquee.operators import split as splits
from marquee.operators import stats
from marquee.operators.model import AlsParams
from marquee.sources.results import list_results, publish
from marquee.sources.tables import read_table
from marquee.sources.workspace import materialize, checkpoint_root, job_folder

RESULT_TABLES = ("all_recommendations", "sample_recommendations", "top_movies", "genre_stats",
                 "rating_distribution", "user_stats", "movies", "users", "model_metrics")


def movies_table(items: DataFrame) -> DataFrame:
    """The catalogue as written to results: genres as '|'-joined text."""
    return items.select("movie_id", "title", F.col("genres_text").alias("genres"), "primary_genre", "year")


def run_record(metrics: DataFrame, counts: DataFrame, params: AlsParams, seconds: float) -> DataFrame:
    """One row: metrics to four places, counts, hyperparameters and fit time to one place."""
    return metrics.crossJoin(counts).select(
        F.bround("rmse", 4).alias("rmse"), F.bround("mae", 4).alias("mae"), F.bround("r2", 4).alias("r2"),
        "num_users", "num_movies", "num_ratings", "train_ratings", "test_ratings",
        F.lit(params.rank).alias("rank"), F.lit(params.max_iter).alias("max_iter"),
        F.lit(float(params.reg_param)).alias("reg_param"), F.lit(round(seconds, 1)).alias("training_seconds"))


def run_pipeline(spark: SparkSession, data_dir: str, results_folder: str, params: AlsParams = AlsParams(),
                 list_length: int = 10, train_fraction: float = 0.8, fmt: str = "parquet") -> DataFrame:
    """Run the whole batch and publish its nine result tables to ``results_folder``.

    Stops with :class:`~marquee.sources.tables.MissingInputError` when an input
    is missing. The clean ratings and the split are checkpointed to the shared
    folder: both feed many jobs and must not be re-derived differently.
    """
    checkpoint_root(spark)
    feed = read_table(spark, data_dir, "movie_ratings")
    catalog = read_table(spark, data_dir, "movie_catalog")
    genre_names = read_table(spark, data_dir, "genre_names")
    viewers = read_table(spark, data_dir, "viewers")

    from marquee.operators import catalog as cat
    from marquee.operators import cleaning

    with ThreadPoolExecutor(max_workers=3) as pool:
        clean, items, profiles = pool.map(materialize, [cleaning.clean_ratings(feed),
                                                         cat.item_catalog(catalog, genre_names),
                                                         cleaning.current_profiles(viewers)])

    split = materialize(splits.shared_random_split(clean, params.seed, train_fraction))
    train = split.filter("is_train").select("user_id", "movie_id", "rating")
    model, uf, mf, seconds = m.fit_als(train, params)
    uf, mf = materialize(uf), materialize(mf)
    metrics = m.error_metrics(m.predict(splits.scorable_test(split), uf, mf))

    counts = (stats.one_row_counts(num_ratings=clean, num_users=profiles, num_movies=items)
              .crossJoin(split.agg(F.count(F.when(F.col("is_train"), 1)).alias("train_ratings"),
                                   F.count(F.when(~F.col("is_train"), 1)).alias("test_ratings"))))
    record = run_record(metrics, counts, params, seconds)

    lists = materialize(rec.recommend_top_n(uf, mf, items, list_length, params.rank))
    item_stats = stats.item_stats(clean)
    tables = {
        "all_recommendations": lists,
        "sample_recommendations": rec.sample_recommendations(lists, profiles),
        "top_movies": stats.most_rated(item_stats, items, 10),
        "genre_stats": stats.genre_stats(clean, items),
        "rating_distribution": stats.rating_distribution(clean),
        "user_stats": stats.user_stats(clean),
        "movies": movies_table(items),
        "users": profiles,
        "model_metrics": record,
    }
    publish(spark, results_folder, tables, fmt)
    return record


def batch_recommender_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run over ``data_dir``; results go to a folder under the shared checkpoint folder."""
    record = run_pipeline(spark, data_dir, job_folder(spark, "batch_results", data_dir))
    return materialize(record)


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch over ``data_dir``, publish its nine tables into one folder and list them.

    Lists and metrics describe the same fit.
    """
    folder = job_folder(spark, "published_results", data_dir)
    run_pipeline(spark, data_dir, folder)
    return list_results(spark, folder)
