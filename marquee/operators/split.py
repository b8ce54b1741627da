"""Train/test splits of the clean ratings and what they leave unscorable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.columns import pair_hash, utc_date

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def hash_split(clean: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """is_train from an MD5 hash of ``'<seed>:<user_id>:<movie_id>'`` mod 100.

    A pure per-row expression: no shuffle, and the same pair always lands on
    the same side whatever the partitioning.
    """
    h = pair_hash(seed, F.col("user_id"), F.col("movie_id"))
    return clean.select("user_id", "movie_id", "rating", (h % 100 < train_percent).alias("is_train"))


def random_split(clean: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8) -> DataFrame:
    """Seeded Bernoulli split: each row is train with probability ``train_fraction``.

    Rows are sorted within their partition first, so the draw depends only on
    the seed, the input and its partitioning. Each row gets exactly one flag,
    so the two sides always add up to the input.
    """
    ordered = clean.select("user_id", "movie_id", "rating").sortWithinPartitions("user_id", "movie_id")
    return ordered.withColumn("is_train", F.rand(seed) < F.lit(train_fraction))


def shared_random_split(clean: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8,
                        accuracy: int = 100_000) -> DataFrame:
    """Seeded random split whose train share is ``train_fraction`` up to ``1 / accuracy``.

    Rows draw ``rand(seed)`` as in :func:`random_split`; instead of cutting at
    the fraction itself, the cut is the draw's ``train_fraction`` quantile, so
    small inputs do not drift from the wanted share. The draws are written
    once, so the quantile and the flags see the same values.
    """
    from marquee.sources.workspace import materialize

    ordered = clean.select("user_id", "movie_id", "rating").sortWithinPartitions("user_id", "movie_id")
    drawn = materialize(ordered.withColumn("_r", F.rand(seed)))
    cut = drawn.agg(F.percentile_approx("_r", train_fraction, accuracy).alias("_cut"))
    return drawn.crossJoin(F.broadcast(cut)).select("user_id", "movie_id", "rating",
                                                    (F.col("_r") <= F.col("_cut")).alias("is_train"))


def stratified_split(clean: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT,
                     bucket_bits: int = 16) -> DataFrame:
    """Per-user split: the first ceil(train% * n) of a user's ratings, by hash then movie_id, are train.

    Ranking inside a user would put a very active user's rows in one task. The
    hash is uniform, so its top ``bucket_bits`` bits cut each user into up to
    2^bucket_bits sub-groups: sub-group sizes are counted (map-side), their
    running offsets come from a window over at most 2^bucket_bits rows per user,
    and each row is ranked only within its own sub-group.
    """
    h = pair_hash(seed, F.col("user_id"), F.col("movie_id"))
    x = clean.select("user_id", "movie_id", "rating", h.alias("_h")).withColumn("_hb", F.shiftright("_h", 32 - bucket_bits))
    sizes = x.groupBy("user_id", "_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    per_user = Window.partitionBy("user_id")
    before = per_user.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("user_id", "_hb", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
                         F.sum("_cnt").over(per_user).alias("_n"))
    ranked = x.join(sizes, ["user_id", "_hb"]).withColumn(
        "_r", F.row_number().over(Window.partitionBy("user_id", "_hb").orderBy("_h", "movie_id")))
    # ceil(p/100 * n) in integer arithmetic
    cut = F.floor((F.col("_n") * train_percent + 99) / 100)
    return ranked.select("user_id", "movie_id", "rating", ((F.col("_before") + F.col("_r")) <= cut).alias("is_train"))


def month_of(ts: F.Column) -> F.Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    return F.trunc(utc_date(ts), "month")


def split_latest_months(clean: DataFrame, months: int = 6) -> DataFrame:
    """The clean ratings with ``test_month``: the month of those from the latest ``months`` months that occur, else null.

    Rows without ts belong to no month.
    """
    dated = clean.withColumn("month", month_of(F.col("ts")))
    latest = dated.filter("month IS NOT NULL").select(F.col("month").alias("test_month")).distinct().orderBy(
        F.desc("test_month")).limit(months)
    return dated.join(F.broadcast(latest), F.col("month") == F.col("test_month"), "left").drop("month")


def split_summary(split: DataFrame) -> DataFrame:
    """Rows and percentage of each side; a side with no rows has 0."""
    totals = split.agg(F.count(F.when(F.col("is_train"), 1)).alias("train"),
                       F.count(F.when(~F.col("is_train"), 1)).alias("test"),
                       F.count(F.lit(1)).alias("all"))
    sides = totals.select(F.explode(F.array(
        F.struct(F.lit("train").alias("side"), F.col("train").alias("rows"), F.col("all").alias("all")),
        F.struct(F.lit("test").alias("side"), F.col("test").alias("rows"), F.col("all").alias("all")))).alias("s"))
    return sides.select("s.side", "s.rows", (F.try_divide(F.col("s.rows").cast("double"), F.col("s.all").cast("double")) * 100.0).alias("pct"))


def train_keys(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct users and distinct movies with a train row."""
    train = split.filter("is_train")
    return train.select("user_id").distinct(), train.select("movie_id").distinct()


def cold_start_rows(split: DataFrame) -> DataFrame:
    """Test rows whose user or movie has no train row."""
    users, movies = train_keys(split)
    test = split.filter(~F.col("is_train")).select("user_id", "movie_id")
    flagged = (test.join(users.withColumn("_u", F.lit(True)), "user_id", "left")
                   .join(movies.withColumn("_m", F.lit(True)), "movie_id", "left"))
    out = flagged.select("user_id", "movie_id", F.col("_u").isNull().alias("cold_user"), F.col("_m").isNull().alias("cold_movie"))
    return out.filter(F.col("cold_user") | F.col("cold_movie"))


def scorable_test(split: DataFrame) -> DataFrame:
    """Test rows whose user and movie both have train rows."""
    users, movies = train_keys(split)
    test = split.filter(~F.col("is_train")).select("user_id", "movie_id", "rating")
    return test.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
