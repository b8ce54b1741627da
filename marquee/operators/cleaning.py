"""Validation and de-duplication of the raw feeds.

* the rating feed becomes the clean fact table (latest valid rating per pair)
  and a quarantine of the rows that fail validation;
* profile versions merge into the current users dimension;
* profiles that break the profile rules, and ratings whose keys are missing
  from a dimension, are reported rather than silently dropped.

Every reduction here is a declarative aggregate (``max`` of a struct), so
Spark combines rows map-side before the shuffle and a hot user or pair never
reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import valid_star

# Quarantine reasons of the rating feed, in the order they are tested.
NULL_RATING = "null_rating"
NAN_RATING = "nan_rating"
OUT_OF_RANGE = "out_of_range"
NOT_WHOLE = "not_whole"


def valid_ratings(feed: DataFrame) -> DataFrame:
    """Rows of the feed whose rating is a whole star value 1..5."""
    return feed.filter(valid_star(F.col("rating")))


def latest_rating_struct() -> F.Column:
    """Order of competing ratings of a pair: a known ts beats none, a later ts
    beats an earlier one, and on a tie the higher rating wins."""
    return F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.col("ts").alias("ts"),
        F.col("rating").cast("double").alias("rating"),
    )


def clean_ratings(feed: DataFrame) -> DataFrame:
    """The latest valid rating per (user_id, movie_id).

    Re-deliveries collapse because the reduction is a ``max``; arrival time
    never decides. Columns: user_id, movie_id, rating (double), ts.
    """
    best = valid_ratings(feed).groupBy("user_id", "movie_id").agg(F.max(latest_rating_struct()).alias("b"))
    return best.select("user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.ts").alias("ts"))


def quarantine_reason(rating: F.Column) -> F.Column:
    """Why a rating fails validation: null, NaN, out of range or not whole."""
    return (F.when(rating.isNull(), NULL_RATING)
             .when(F.isnan(rating), NAN_RATING)
             .when((rating < 1) | (rating > 5), OUT_OF_RANGE)
             .otherwise(NOT_WHOLE))


def quarantine_ratings(feed: DataFrame) -> DataFrame:
    """Every invalid feed row, repeats included, with its reason."""
    return (feed.filter(~valid_star(F.col("rating")))
                .select("user_id", "movie_id", "rating", "ts", "loaded_at",
                        quarantine_reason(F.col("rating")).alias("reason")))


def current_profiles(versions: DataFrame) -> DataFrame:
    """Merge profile versions into one row per user: the latest ``updated_at``.

    The merge is a ``max`` over versions, so it is order-free and idempotent:
    merging in batches, in any order, or the same batch twice, gives one table.
    """
    latest = versions.groupBy("user_id").agg(
        F.max(F.struct("updated_at", "age", "gender", "occupation", "zip")).alias("v"))
    return latest.select("user_id", "v.age", "v.gender", "v.occupation", "v.zip", "v.updated_at")


# Profile rule names.
BAD_AGE = "bad_age"
BAD_GENDER = "bad_gender"
BAD_OCCUPATION = "bad_occupation"
NO_ZIP = "no_zip"


def profile_violations(profiles: DataFrame, occupations: DataFrame, max_age: int = 100) -> DataFrame:
    """One row per (user_id, reason) for each profile rule a current profile breaks.

    Matching is exact: case and white space count. The list of valid
    occupations is a small fixed lookup and is broadcast.
    """
    valid_occ = occupations.select(F.col("occupation").alias("_occ")).distinct().withColumn("_known", F.lit(True))
    p = profiles.join(F.broadcast(valid_occ), profiles["occupation"] == valid_occ["_occ"], "left")
    age = F.col("age")
    checks = F.array(
        F.when(age.isNull() | (age < 1) | (age > max_age), F.lit(BAD_AGE)),
        F.when(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)), F.lit(BAD_GENDER)),
        F.when(F.col("_known").isNull(), F.lit(BAD_OCCUPATION)),
        F.when(F.col("zip").isNull() | (F.col("zip") == ""), F.lit(NO_ZIP)),
    )
    return (p.select("user_id", F.explode(F.array_compact(checks)).alias("reason")))


def orphan_ratings(clean: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean ratings whose user has no profile row or whose movie is uncatalogued.

    These are the rows that an inner join with either dimension drops.
    """
    users = profiles.select("user_id").distinct().withColumn("_has_user", F.lit(True))
    movies = catalog.select("movie_id").distinct().withColumn("_has_movie", F.lit(True))
    flagged = (clean.join(users, "user_id", "left").join(movies, "movie_id", "left")
                    .withColumn("missing_user", F.col("_has_user").isNull())
                    .withColumn("missing_movie", F.col("_has_movie").isNull()))
    return (flagged.filter(F.col("missing_user") | F.col("missing_movie"))
                   .select("user_id", "movie_id", "rating", "missing_user", "missing_movie"))
