"""Ingest jobs: clean fact table, quarantines, dimensions and the id index."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, films
from marquee.operators.model import dense_index
from marquee.plans import common
from marquee.plans.common import CLEAN_RATINGS_CTE, CURRENT_VIEWERS_CTE, ITEM_CATALOG_CTE, with_views
from marquee.sources import registry
from marquee.sources.keyed_store import KeyedStore
from marquee.sources.schemas import VIEWERS
from marquee.sources.tables import read_table, table_path
from marquee.sources.workspace import fresh_folder, input_fingerprint, job_folder


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating fact table: written once per feed version, keyed by user and movie, and read back."""
    return common.clean_ratings(spark, data_dir)


CLEAN_RATINGS_SQL = with_views(CLEAN_RATINGS_CTE) + "SELECT * FROM clean_ratings"


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed rows with their reason, written to a quarantine table apart from the clean ratings."""
    out = fresh_folder(spark, "quarantine_ratings", data_dir)
    cleaning.quarantine_ratings(read_table(spark, data_dir, "movie_ratings")).write.parquet(out)
    return spark.read.parquet(out)


QUARANTINE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, loaded_at,
       CASE WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) THEN 'nan_rating'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_range' ELSE 'not_whole' END AS reason
FROM movie_ratings
WHERE rating IS NULL OR isnan(rating) OR rating NOT IN (1, 2, 3, 4, 5)
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings that inner joins with the dimensions would drop, flagged by the missing side."""
    return cleaning.orphan_ratings(common.clean_ratings(spark, data_dir), read_table(spark, data_dir, "viewers"),
                                   read_table(spark, data_dir, "movie_catalog"))


ORPHAN_RATINGS_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT user_id, movie_id, rating,
       user_id NOT IN (SELECT user_id FROM viewers) AS missing_user,
       movie_id NOT IN (SELECT movie_id FROM movie_catalog) AS missing_movie
FROM clean_ratings
WHERE user_id NOT IN (SELECT user_id FROM viewers) OR movie_id NOT IN (SELECT movie_id FROM movie_catalog)
"""


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue dimension: one row per entry with genre list, primary genre and year."""
    return common.items(spark, data_dir)


ITEM_CATALOG_SQL = with_views(ITEM_CATALOG_CTE) + "SELECT * FROM item_catalog"


def film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film of every catalogue entry (movie_id, film_id), written as a table once per version of the catalogue."""
    catalog = table_path(data_dir, "movie_catalog")
    folder = job_folder(spark, "film_ids", catalog, input_fingerprint(spark, catalog))
    location = registry.latest(spark, folder)
    if location is None:
        location = registry.new_location(folder)
        films.film_ids(read_table(spark, data_dir, "movie_catalog")).write.parquet(location)
        registry.register(spark, folder, location)
    return spark.read.schema("movie_id bigint, film_id bigint").parquet(location)


def ratings_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with the entries of the same film folded into one, so that a film's ratings aren't split."""
    return films.ratings_by_film(common.clean_ratings(spark, data_dir), film_ids(spark, data_dir))


RATINGS_BY_FILM_SQL = with_views(CLEAN_RATINGS_CTE) + """,
films AS (
  SELECT movie_id, CASE WHEN trim(title, ' ') <> '' THEN min(movie_id) OVER (PARTITION BY trim(title, ' ')) ELSE movie_id END AS film_id
  FROM movie_catalog),
folded AS (SELECT r.*, coalesce(f.film_id, r.movie_id) AS film_id FROM clean_ratings r LEFT JOIN films f USING (movie_id))
SELECT user_id, film_id, rating, ts, count(*) OVER (PARTITION BY user_id, film_id) AS merged FROM folded
QUALIFY row_number() OVER (PARTITION BY user_id, film_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""


def upsert_profiles(spark: SparkSession, versions: DataFrame, store_path: str, batch_id: int) -> KeyedStore:
    """Upsert profile versions into the stored users table at ``store_path``.

    The newest ``updated_at`` wins per user, so an older version never
    overwrites a newer one, and re-applying a batch id changes nothing.
    """
    store = KeyedStore(spark, store_path, VIEWERS, keys=["user_id"], order=["updated_at"])
    store.upsert(versions, batch_id)
    return store


def current_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per user, kept in a stored users table merged from the profile versions."""
    store_path = job_folder(spark, "users_table", data_dir)
    # a delivery is one batch, numbered by its content: a re-run replays it, another delivery adds to the table
    delivery = input_fingerprint(spark, table_path(data_dir, "viewers"))
    batch_id = int(hashlib.sha1(delivery.encode()).hexdigest()[:15], 16)
    store = KeyedStore(spark, store_path, VIEWERS, keys=["user_id"], order=["updated_at"])
    if not store.has_batch(batch_id):
        upsert_profiles(spark, read_table(spark, data_dir, "viewers"), store_path, batch_id)
    return store.current().select("user_id", "age", "gender", "occupation", "zip", "updated_at")


CURRENT_VIEWERS_SQL = with_views(CURRENT_VIEWERS_CTE) + "SELECT * FROM current_viewers"


def viewer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles that break a profile rule, one row per (user, rule)."""
    return cleaning.profile_violations(common.profiles(spark, data_dir), read_table(spark, data_dir, "occupation_names"))


VIEWER_QUARANTINE_SQL = with_views(CURRENT_VIEWERS_CTE) + """
SELECT user_id, 'bad_age' AS reason FROM current_viewers WHERE age IS NULL OR age < 1 OR age > 100
UNION ALL
SELECT user_id, 'bad_gender' FROM current_viewers WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL
SELECT user_id, 'bad_occupation' FROM current_viewers
WHERE occupation IS NULL OR occupation NOT IN (SELECT occupation FROM occupation_names)
UNION ALL
SELECT user_id, 'no_zip' FROM current_viewers WHERE zip IS NULL OR zip = ''
"""


def extend_id_index(spark: SparkSession, clean: DataFrame, index_path: str) -> DataFrame:
    """Extend the persisted (kind, id, idx) index at ``index_path`` with unseen ids.

    Existing ids keep their indices; new ids get the next unused ones. Only the
    new rows are appended, so a re-run on the same input writes nothing new.
    """
    schema = "kind string, id long, idx int"
    try:
        existing = spark.read.schema(schema).parquet(index_path)
        existing.limit(1).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = spark.createDataFrame([], schema)
    fresh = []
    for kind, col in (("user", "user_id"), ("movie", "movie_id")):
        have = existing.filter(F.col("kind") == kind).select("id", "idx")
        new = dense_index(clean, col, have).select(F.lit(kind).alias("kind"), "id", "idx")
        fresh.append(new)
    fresh[0].unionByName(fresh[1]).write.mode("append").parquet(index_path)
    return spark.read.schema(schema).parquet(index_path)


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persisted dense 32-bit indices for every user and movie id of the clean ratings."""
    path = job_folder(spark, "id_index", table_path(data_dir, "movie_ratings"))
    return extend_id_index(spark, common.clean_ratings(spark, data_dir), path)
