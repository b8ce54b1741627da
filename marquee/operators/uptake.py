"""Whether users rate the movies that they were shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.columns import utc_date

PAIR = ["user_id", "movie_id"]


def rating_events(valid: DataFrame) -> DataFrame:
    """Dated ratings, repeated deliveries removed: per user, movie and instant their number and the highest rating."""
    events = valid.filter("ts IS NOT NULL").select(*PAIR, "rating", "ts", "loaded_at").distinct()
    return events.groupBy(*PAIR, "ts").agg(F.count(F.lit(1)).alias("events"),
                                           F.max("rating").cast("double").alias("rating"))


def uptake(shown: DataFrame, events: DataFrame) -> DataFrame:
    """For each shown movie the ratings that the user gave it afterwards, each credited to the latest showing before it.

    ``shown`` has request_id, position, user_id, movie_id and asked_at; showings at the
    same instant count in the order of request_id. A rating at the very instant of
    a showing isn't after it. A pair's history is searched day by day, with the
    last showing of earlier days carried over, so that no task gets the whole
    history of a pair that is shown and rated all the time.
    """
    rated = events.join(shown.select(PAIR).distinct(), PAIR, "left_semi")
    marks = (shown.select(*PAIR, F.col("asked_at").alias("at"), "request_id", F.lit(None).cast("long").alias("events"),
                          F.lit(None).cast("double").alias("rating"))
             .unionByName(rated.select(*PAIR, F.col("ts").alias("at"), F.lit(None).cast("long").alias("request_id"),
                                       "events", "rating"))
             .withColumn("day", utc_date(F.col("at"))))
    days = marks.groupBy(*PAIR, "day").agg(
        F.max(F.when(F.col("request_id").isNotNull(), F.struct("at", "request_id"))).alias("last_shown"))
    before = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*PAIR, "day", F.last("last_shown.request_id", ignorenulls=True).over(before).alias("earlier_id"))
    # nulls first: a rating comes before the showings of the same instant
    within = (Window.partitionBy(*PAIR, "day").orderBy("at", F.asc_nulls_first("request_id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (marks.withColumn("same_day_id", F.last("request_id", ignorenulls=True).over(within))
                .filter("events IS NOT NULL").join(carried, [*PAIR, "day"])
                .withColumn("request_id", F.coalesce("same_day_id", "earlier_id")).filter("request_id IS NOT NULL"))
    per_showing = credited.groupBy("request_id", "movie_id").agg(
        F.sum("events").alias("ratings_after"), F.min(F.struct("at", "rating")).alias("first"))
    return shown.join(per_showing, ["request_id", "movie_id"], "left").select(
        "request_id", "position", "movie_id", "asked_at", F.coalesce("ratings_after", F.lit(0)).alias("ratings_after"),
        F.col("first.at").alias("first_rated_at"), F.col("first.rating").alias("first_rating"))
