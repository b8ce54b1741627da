"""Readers for the headerless delimited files of a MovieLens-style dataset.

They return DataFrames in the shapes of the package's input tables, so every
job runs unchanged on them:

* ratings (tab-separated ``user id, item id, rating, epoch seconds``) become
  the rating feed; the file has no arrival time, so ``loaded_at`` is ``ts``;
* the item file (pipe-separated, Latin-1, 24 fields) is the catalogue;
* the user file (pipe-separated ``id, age, gender, occupation, zip``) is one
  profile version per user; zip codes stay text;
* the genre file (``name|id``) becomes the genre lookup, and the occupation
  file (one name per line) the occupation list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.schemas import MOVIE_CATALOG

# Quoting is off: titles may hold quote characters that are plain text.
NO_QUOTE = "\u0000"
# Timestamp given to single-version profiles read from a user file.
PROFILE_EPOCH = "1970-01-01 00:00:00"


def _csv(spark: SparkSession, schema: T.StructType, path: str, sep: str, encoding: str = "UTF-8") -> DataFrame:
    return (spark.read.schema(schema).option("sep", sep).option("header", "false").option("quote", NO_QUOTE)
            .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))


def read_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Tab-separated ratings as the rating feed (loaded_at is ts)."""
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                           T.StructField("rating", T.FloatType()), T.StructField("epoch", T.LongType())])
    raw = _csv(spark, schema, path, sep)
    ts = F.timestamp_seconds("epoch")
    return raw.select("user_id", "movie_id", "rating", ts.alias("ts"), ts.alias("loaded_at"))


def read_items(spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """The pipe-separated Latin-1 item file as the 24-field catalogue."""
    return _csv(spark, MOVIE_CATALOG, path, sep, encoding)


def read_users(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """The pipe-separated user file as one profile version per user."""
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("age", T.IntegerType()),
                           T.StructField("gender", T.StringType()), T.StructField("occupation", T.StringType()),
                           T.StructField("zip", T.StringType())])
    return _csv(spark, schema, path, sep).withColumn("updated_at", F.to_timestamp(F.lit(PROFILE_EPOCH)))


def read_genres(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """(genre_id, genre, flag_column); display names drop apostrophes, flag columns are
    lower-case with '_' for '-', matching the catalogue's column names."""
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("genre_id", T.IntegerType())])
    raw = _csv(spark, schema, path, sep).filter(F.col("name").isNotNull() & (F.trim("name") != ""))
    display = F.regexp_replace("name", "'", "")
    return raw.select("genre_id", F.when(F.col("genre_id") == 0, F.lower(display)).otherwise(display).alias("genre"),
                      F.regexp_replace(F.lower(display), "-", "_").alias("flag_column"))


def read_occupations(spark: SparkSession, path: str) -> DataFrame:
    """One occupation name per line."""
    schema = T.StructType([T.StructField("occupation", T.StringType())])
    return _csv(spark, schema, path, "\t").filter(F.col("occupation").isNotNull() & (F.col("occupation") != ""))
