"""Audience profiles: ages, genders, occupations, and rating behaviour by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.columns import gender_label, title_case
from marquee.operators.stats import histogram, rating_sums, with_share

# Right-closed age groups of the dashboard: (0, 18], (18, 25], ... (55, 100].
AGE_EDGES = (0, 18, 25, 35, 45, 55, 100)
AGE_LABELS = ("<18", "18-24", "25-34", "35-44", "45-54", "55+")


def age_bucket(age: F.Column, edges=AGE_EDGES, closed: str = "right") -> F.Column:
    """1-based group of ``age`` between consecutive edges; null outside them."""
    expr = None
    for i in range(1, len(edges)):
        lo, hi = edges[i - 1], edges[i]
        cond = (age > lo) & (age <= hi) if closed == "right" else (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def age_label(bucket: F.Column, labels=AGE_LABELS) -> F.Column:
    """Label of a 1-based age group; null for no group."""
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(bucket == i, F.lit(label)) if expr is None else expr.when(bucket == i, F.lit(label))
    return expr


def age_groups(profiles: DataFrame, edges=AGE_EDGES, labels=AGE_LABELS) -> DataFrame:
    """Users per age group; every group has a row, empty ones with 0."""
    counts = (profiles.select(age_bucket(F.col("age"), edges).alias("bucket"))
              .filter(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("users")))
    grid = profiles.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.sequence(F.lit(1), F.lit(len(labels)))).alias("bucket"))
    out = grid.join(counts, "bucket", "left")
    return out.select(F.col("bucket").cast("int").alias("bucket"), age_label(F.col("bucket"), labels).alias("age_group"),
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def age_histogram(profiles: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the known ages, with their mean on every row."""
    ages = profiles.select("age").filter(F.col("age").isNotNull())
    return histogram(ages, "age", bins, "users", extra={"mean_age": F.avg(F.col("x").cast("double"))})


def gender_split(profiles: DataFrame) -> DataFrame:
    """Users and share per stored gender value (null is its own group), with a label."""
    counts = profiles.groupBy("gender").agg(F.count(F.lit(1)).alias("users"))
    return with_share(counts, "users").select("gender", gender_label(F.col("gender")).alias("label"), "users", "pct")


def occupation_counts(profiles: DataFrame) -> DataFrame:
    """Users per stored occupation, ranked by users then occupation."""
    counts = (profiles.filter(F.col("occupation").isNotNull())
              .groupBy("occupation").agg(F.count(F.lit(1)).alias("users")))
    w = Window.orderBy(F.desc("users"), F.asc("occupation"))
    return counts.select("occupation", "users", F.row_number().over(w).alias("rank"))


def top_occupations(counts: DataFrame, n: int = 12) -> DataFrame:
    """The rows of ranked occupation counts with rank 1..n."""
    return counts.filter(F.col("rank") <= n)


def user_profiles(profiles: DataFrame) -> DataFrame:
    """Age, gender label and title-cased occupation per profile."""
    return profiles.select("user_id", "age", gender_label(F.col("gender")).alias("gender_label"),
                           title_case(F.col("occupation")).alias("occupation_title"))


def user_genre_sums(clean: DataFrame, items: DataFrame) -> DataFrame:
    """n and sum of ratings per (user_id, primary_genre) over catalogued movies."""
    rated = clean.join(items.select("movie_id", "primary_genre"), "movie_id")
    return rated.groupBy("user_id", "primary_genre").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum(F.col("rating").cast("double")).alias("s"))


def _group_stats(per_user: DataFrame, keys: list[str]) -> DataFrame:
    g = per_user.groupBy(*keys).agg(F.sum("n").alias("total_ratings"), F.sum("s").alias("_s"),
                                    F.count(F.lit(1)).alias("raters"))
    return g.select(*keys, "total_ratings", (F.col("_s") / F.col("total_ratings")).alias("avg_rating"), "raters")


def genre_stats_by_age_group(clean: DataFrame, items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Volume, mean and distinct raters per (age group, primary genre).

    Ratings are reduced per (user, genre) before meeting the profiles, so the
    profile join and the final grouping see at most one row per user and genre.
    """
    groups = profiles.select("user_id", age_label(age_bucket(F.col("age"))).alias("age_group")).filter(F.col("age_group").isNotNull())
    per_user = user_genre_sums(clean, items).join(groups, "user_id")
    out = _group_stats(per_user, ["age_group", "primary_genre"])
    return out.select("age_group", "primary_genre", "total_ratings", "avg_rating", "raters")


def genre_stats_by_gender(clean: DataFrame, items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Volume, mean and raters per (stored gender, primary genre); users reduced first."""
    per_user = user_genre_sums(clean, items).join(profiles.select("user_id", "gender"), "user_id")
    out = _group_stats(per_user, ["gender", "primary_genre"])
    return out.select("gender", "primary_genre", "total_ratings", "avg_rating", "raters")


def occupation_rating_stats(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Raters, volume and mean rating per stored occupation (null is a group)."""
    per_user = rating_sums(clean, ["user_id"]).join(profiles.select("user_id", "occupation"), "user_id")
    out = _group_stats(per_user, ["occupation"])
    return out.select("occupation", "raters", "total_ratings", "avg_rating")
