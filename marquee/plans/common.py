"""Inputs shared by the named jobs: the cleaned tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import cleaning
from marquee.operators import split as splits
from marquee.sources import registry
from marquee.sources.tables import read_table, table_path
from marquee.sources.workspace import input_fingerprint, job_folder

CLEAN_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts timestamp"


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact table of ``data_dir``, derived once per version of the feed.

    Cleaning shuffles the whole raw feed; the result is written once under the
    shared checkpoint folder, keyed by the feed's size and modification time,
    and every later job reads the stored table instead.
    """
    feed_path = table_path(data_dir, "movie_ratings")
    folder = job_folder(spark, "clean_table", feed_path, input_fingerprint(spark, feed_path))
    location = registry.latest(spark, folder)
    if location is None:
        location = registry.new_location(folder)
        cleaning.clean_ratings(read_table(spark, data_dir, "movie_ratings")).write.parquet(location)
        registry.register(spark, folder, location)
    return spark.read.schema(CLEAN_SCHEMA).parquet(location)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue dimension of ``data_dir``: decoded genres, primary genre and release year."""
    return cat.item_catalog(read_table(spark, data_dir, "movie_catalog"), read_table(spark, data_dir, "genre_names"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of every user of ``data_dir`` (latest version)."""
    return cleaning.current_profiles(read_table(spark, data_dir, "viewers"))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ratings of ``data_dir`` with the reproducible pair-hash train flag."""
    return splits.hash_split(clean_ratings(spark, data_dir))


# DuckDB views over the input tables, shared by the check SQL of the jobs.
CLEAN_RATINGS_CTE = """clean_ratings AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM movie_ratings
    WHERE rating IN (1, 2, 3, 4, 5) AND NOT isnan(rating)) t
  WHERE rn = 1)"""

ITEM_CATALOG_CTE = """item_genres AS (
  SELECT movie_id, list(genre ORDER BY genre_id) AS genres
  FROM (UNPIVOT (SELECT movie_id, action, adventure, animation, childrens, comedy, crime, documentary, drama,
                        fantasy, film_noir, horror, musical, mystery, romance, sci_fi, thriller, war, western
                 FROM movie_catalog)
        ON action, adventure, animation, childrens, comedy, crime, documentary, drama, fantasy, film_noir,
           horror, musical, mystery, romance, sci_fi, thriller, war, western
        INTO NAME flag_column VALUE v) u
  JOIN genre_names USING (flag_column)
  WHERE v = 1
  GROUP BY movie_id),
item_catalog AS (
  SELECT c.movie_id, c.title, coalesce(g.genres, ['Unknown']) AS genres,
         array_to_string(coalesce(g.genres, ['Unknown']), '|') AS genres_text,
         coalesce(g.genres, ['Unknown'])[1] AS primary_genre,
         coalesce(nullif(regexp_extract(c.release_date, '([0-9]{4})', 1), ''), 'Unknown') AS year
  FROM movie_catalog c LEFT JOIN item_genres g USING (movie_id))"""

CURRENT_VIEWERS_CTE = """current_viewers AS (
  SELECT user_id, age, gender, occupation, zip, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM viewers) t
  WHERE rn = 1)"""

HASH_SPLIT_CTE = """hash_split AS (
  SELECT user_id, movie_id, rating,
         CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 AS is_train
  FROM clean_ratings)"""


def with_views(*ctes: str) -> str:
    """A WITH clause over the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"
