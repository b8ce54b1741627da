"""Catalogue entries of the same film, folded into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import latest_rating_struct


def film_ids(catalog: DataFrame) -> DataFrame:
    """Each catalogue entry's film_id: the lowest movie_id among the entries with its title.

    Titles are compared without leading and trailing spaces; case, accents and
    inner spaces count. An entry without a title is a film of its own.
    """
    entries = catalog.select("movie_id", F.nullif(F.trim("title"), F.lit("")).alias("title"))
    # only shared titles take part in the second join, so most entries never meet another one
    shared = (entries.filter("title IS NOT NULL").groupBy("title")
              .agg(F.min("movie_id").alias("first_id"), F.count(F.lit(1)).alias("entries")).filter("entries > 1"))
    return entries.join(shared, "title", "left").select("movie_id", F.coalesce("first_id", "movie_id").alias("film_id"))


def ratings_by_film(clean: DataFrame, films: DataFrame) -> DataFrame:
    """One rating per user and film: the latest of those given to any of the film's entries.

    ``merged`` counts the ratings folded into the row. A rated movie that
    ``films`` doesn't list is a film of its own.
    """
    moved = films.filter("film_id <> movie_id")
    folded = clean.join(moved, "movie_id", "left").withColumn("film_id", F.coalesce("film_id", "movie_id"))
    latest = folded.groupBy("user_id", "film_id").agg(F.max(latest_rating_struct()).alias("r"),
                                                      F.count(F.lit(1)).alias("merged"))
    return latest.select("user_id", "film_id", "r.rating", "r.ts", "merged")
