"""Descriptive statistics of the ratings and the catalogue.

Rating statistics are built from per-key sums and counts (n, sum, sum of
squares), which Spark combines map-side; joins with the catalogue happen on
the per-movie aggregates, not on raw ratings, so the big input is shuffled
once, already reduced. Integer star values make these sums exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.binning import bin_edge, bin_range, equal_width_bin
from marquee.functions.columns import min_max_scale, rating_label
from marquee.operators.topk import top_n


def mean_of(n: Column, s: Column) -> Column:
    """Mean from a count and a sum."""
    return s / n


def sample_std(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; null when n < 2."""
    var = (ss - s * s / n) / (n - F.lit(1))
    return F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), var)))


def one_row_counts(**frames: DataFrame) -> DataFrame:
    """One row holding ``count(*)`` of each frame under its keyword name."""
    out = None
    for name, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias(name))
        out = c if out is None else out.crossJoin(c)
    return out


def dataset_summary(clean: DataFrame, profiles: DataFrame, items: DataFrame) -> DataFrame:
    """Row counts of the fact and both dimensions, and the matrix density in percent.

    Density uses the dimension row counts and is null when either is zero.
    The three inputs are reduced to one row each before they meet.
    """
    counts = one_row_counts(num_ratings=clean, num_users=profiles, num_movies=items)
    density = F.try_divide(F.col("num_ratings").cast("double"), (F.col("num_users") * F.col("num_movies")).cast("double")) * 100.0
    return counts.select("num_ratings", "num_users", "num_movies", density.alias("density"))


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Count of clean ratings per star value, with a display label."""
    counts = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("rating", "count", rating_label(F.col("rating")).alias("label"))


def with_share(counts: DataFrame, count_col: str, name: str = "pct") -> DataFrame:
    """Add each row's percentage of the column total.

    Meant for already-aggregated rows (a handful of groups); the total is a
    window over that small frame.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(name, F.col(count_col) / total * 100.0)


def rating_shares(distribution: DataFrame) -> DataFrame:
    """Each star value's percentage of the distribution total."""
    return with_share(distribution.select("rating", "count"), "count")


def rating_summary(distribution: DataFrame) -> DataFrame:
    """Total, count-weighted mean and mode (ties go to the lowest value)."""
    return distribution.agg(
        F.sum("count").alias("total"),
        (F.sum(F.col("rating") * F.col("count")) / F.sum("count")).alias("mean_rating"),
        F.max(F.struct(F.col("count"), (-F.col("rating")).alias("neg")))["neg"].alias("_neg_mode"),
    ).select("total", "mean_rating", (-F.col("_neg_mode")).alias("mode_rating"))


def rating_sums(clean: DataFrame, keys: list[str]) -> DataFrame:
    """n, s (sum) and ss (sum of squares) of ratings per key."""
    r = F.col("rating").cast("double")
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss"))


def item_stats(clean: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of each movie's clean ratings."""
    sums = rating_sums(clean, ["movie_id"])
    return sums.select("movie_id", F.col("n").alias("num_ratings"), mean_of(F.col("n"), F.col("s")).alias("avg_rating"),
                       sample_std(F.col("n"), F.col("s"), F.col("ss")).alias("std_rating"))


def most_rated(stats: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogued movies with most ratings (ties: lower movie_id first)."""
    joined = stats.join(items.select("movie_id", "title", "primary_genre"), "movie_id")
    ranked = top_n(joined, [F.desc("num_ratings"), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "title", "primary_genre", "num_ratings", "avg_rating", "std_rating")


def most_rated_scaled(stats: DataFrame, items: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most-rated catalogued movies with their mean scaled to 0..1 among them."""
    top = most_rated(stats, items, n)
    whole = Window.partitionBy()
    lo, hi = F.min("avg_rating").over(whole), F.max("avg_rating").over(whole)
    return top.select("rank", "movie_id", "title", "num_ratings", "avg_rating",
                      min_max_scale(F.col("avg_rating"), lo, hi).alias("scaled_avg"))


def genre_stats(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings per primary genre: total, mean, rating rows and distinct movies.

    Ratings are first reduced per movie, then joined with the catalogue, so
    the join sees one row per rated movie instead of one per rating.
    """
    per_movie = rating_sums(clean, ["movie_id"]).join(items.select("movie_id", "primary_genre"), "movie_id")
    g = per_movie.groupBy("primary_genre").agg(F.sum("n").alias("total_ratings"), F.sum("s").alias("_s"),
                                               F.count(F.lit(1)).alias("distinct_items"))
    return g.select("primary_genre", "total_ratings", (F.col("_s") / F.col("total_ratings")).alias("avg_rating"),
                    F.col("total_ratings").alias("item_rows"), "distinct_items")


def genre_stats_all_genres(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings per genre, crediting each rating to every genre of its movie."""
    per_movie = rating_sums(clean, ["movie_id"]).join(items.select("movie_id", "genres"), "movie_id")
    exploded = per_movie.select(F.explode("genres").alias("genre"), "n", "s")
    g = exploded.groupBy("genre").agg(F.sum("n").alias("total_ratings"), F.sum("s").alias("_s"),
                                      F.count(F.lit(1)).alias("distinct_items"))
    return g.select("genre", "total_ratings", (F.col("_s") / F.col("total_ratings")).alias("avg_rating"), "distinct_items")


def top_genres(stats: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` primary genres with most ratings (ties by name)."""
    ranked = top_n(stats, [F.desc("total_ratings"), F.asc("primary_genre")], n)
    return ranked.select("rank", "primary_genre", "total_ratings", "avg_rating")


def catalog_by_genre(items: DataFrame) -> DataFrame:
    """Catalogue entries and their share per primary genre."""
    counts = items.groupBy("primary_genre").agg(F.count(F.lit(1)).alias("num_items"))
    return with_share(counts, "num_items")


def genre_options(stats: DataFrame) -> DataFrame:
    """The primary genres of the genre statistics, numbered in code-point order.

    There is one row per genre of a fixed lookup, so numbering them in a single
    window is cheap.
    """
    genres = stats.select("primary_genre").distinct()
    return genres.select(F.row_number().over(Window.orderBy("primary_genre")).alias("position"), "primary_genre")


def user_stats(clean: DataFrame) -> DataFrame:
    """Count and mean of each user's clean ratings."""
    sums = rating_sums(clean, ["user_id"])
    return sums.select("user_id", F.col("n").alias("num_ratings"), mean_of(F.col("n"), F.col("s")).alias("avg_rating"))


def activity_summary(stats: DataFrame) -> DataFrame:
    """Least, greatest, mean and exact median of ratings per user.

    ``median`` keeps a map from value to frequency, which is bounded by the
    number of distinct counts, not by the number of users.
    """
    x = F.col("num_ratings")
    return stats.agg(F.min(x).alias("min_ratings"), F.max(x).alias("max_ratings"),
                     F.avg(x.cast("double")).alias("mean_ratings"),
                     F.median(x).cast("double").alias("median_ratings"))


def approx_activity_summary(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`activity_summary`, with a streaming-quantile median of bounded memory."""
    x = F.col("num_ratings")
    return stats.agg(F.min(x).alias("min_ratings"), F.max(x).alias("max_ratings"),
                     F.avg(x.cast("double")).alias("mean_ratings"),
                     F.percentile_approx(x, 0.5, accuracy).cast("long").alias("approx_median"))


def histogram(values: DataFrame, col: str, bins: int, count_name: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` with exactly ``bins`` rows (empty bins kept).

    The range is a one-row global aggregate attached to every value with a
    broadcast; the bin grid is exploded from that same row.
    """
    v = values.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
    aggs = [F.min("x").alias("lo0"), F.max("x").alias("hi0")] + [e.alias(k) for k, e in (extra or {}).items()]
    rng = v.agg(*aggs)
    lo, hi = bin_range(F.col("lo0"), F.col("hi0"))
    rng = rng.select("*", lo.alias("lo"), hi.alias("hi"))
    binned = v.crossJoin(F.broadcast(rng.select("lo", "hi"))).select(equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi", *(extra or {}).keys())
    grid = grid.filter(F.col("lo").isNotNull())
    out = grid.join(counts, "bin", "left")
    return out.select("bin", bin_edge(F.col("lo"), F.col("hi"), bins, F.col("bin") - 1).alias("lower"),
                      bin_edge(F.col("lo"), F.col("hi"), bins, F.col("bin")).alias("upper"),
                      F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), *(extra or {}).keys())


def activity_histogram(stats: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of ratings per user."""
    return histogram(stats, "num_ratings", bins, "users")


def approx_distinct_raters_per_genre(clean: DataFrame, items: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per primary genre from mergeable HLL sketches.

    A sketch of raters is built per movie with map-side combining, the small
    per-movie sketches are joined to the catalogue, and unioned per genre, so
    raw ratings never pass through the catalogue join.
    """
    per_movie = clean.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    per_genre = (per_movie.join(items.select("movie_id", "primary_genre"), "movie_id")
                 .groupBy("primary_genre").agg(F.hll_union_agg("sk").alias("sk")))
    return per_genre.select("primary_genre", F.hll_sketch_estimate("sk").alias("approx_raters"))


def never_rated(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Catalogue entries without a single clean rating."""
    rated = clean.select("movie_id").distinct()
    return items.join(rated, "movie_id", "left_anti").select("movie_id", "title", "primary_genre", "year")


def arrival_delay(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per arrival day (UTC date of loaded_at): rows, rows without ts, rows later than
    ``late_after_days`` after their ts, and the longest delay in hours."""
    delay_h = (F.unix_micros("loaded_at") - F.unix_micros("ts")) / 3.6e9
    late = F.col("loaded_at") > F.col("ts") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return feed.groupBy(F.to_date("loaded_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("untimed"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(delay_h).alias("max_delay_hours"))
