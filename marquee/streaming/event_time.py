"""Event-time views of the streamed rating feed."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.columns import utc_date
from marquee.operators import cleaning
from marquee.sources.files import child_names
from marquee.sources.keyed_store import BATCH_COLUMN, KeyedStore
from marquee.sources.schemas import MOVIE_RATINGS
from marquee.sources.tables import read_stream, table_path
from marquee.sources.workspace import stream_folder

# A rating arriving more than this long after it was made is late.
LATE_AFTER = "7 days"

# Events that arrived within one such period share a folder.
PERIOD_SECONDS = 30 * 24 * 3600

DAY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
                           T.StructField("s", T.DoubleType()), T.StructField("as_of", T.LongType())])


class SeenEvents:
    """Every distinct rating event so far, filed by the time of its arrival.

    A re-delivery copies the whole row, its arrival time included. So a batch is only
    held against stored events of the same time span, however long the feed has run and
    in whatever order its files come.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self, first: int, last: int, below_batch: int) -> DataFrame:
        """Events of earlier batches that arrived between two times, in microseconds."""
        periods = range(first // 1_000_000 // PERIOD_SECONDS, last // 1_000_000 // PERIOD_SECONDS + 1)
        folders = [f"{self.path}/{name}" for name in child_names(self.spark, self.path)
                   if name.startswith("period=") and int(name.split("=")[1]) in periods]
        schema = T.StructType([*MOVIE_RATINGS.fields, T.StructField("period", T.LongType()),
                               T.StructField(BATCH_COLUMN, T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        # rows are sorted by arrival, so the files skip what lies outside the span
        return (self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
                .filter((F.col(BATCH_COLUMN) < below_batch)
                        & F.col("loaded_at").between(*(F.timestamp_micros(F.lit(t)) for t in (first, last)))))

    def new_in(self, events: DataFrame, batch_id: int) -> DataFrame:
        """The distinct events that no batch before ``batch_id`` held."""
        arrived = F.unix_micros("loaded_at")
        span = events.agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).first()
        if span["first"] is None:
            return events
        names = MOVIE_RATINGS.fieldNames()
        seen = self._stored(span["first"], span["last"], batch_id).select([F.col(n).alias(f"seen_{n}") for n in names])
        same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"seen_{n}")) for n in names])
        return events.select(names).distinct().join(seen, same, "left_anti")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Store the new events of a batch. Storing them again changes nothing, as only their presence counts."""
        (events.withColumn("period", F.floor(F.unix_seconds("loaded_at") / PERIOD_SECONDS))
         .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).hint("rebalance", "period")
         .sortWithinPartitions("period", BATCH_COLUMN, "loaded_at")
         .write.partitionBy("period", BATCH_COLUMN).mode("append").parquet(self.path))


def is_late(loaded_at: F.Column, ts: F.Column) -> F.Column:
    """True for rows without ts or arriving more than the lateness limit after ts."""
    return ts.isNull() | (loaded_at > ts + F.expr(f"INTERVAL {LATE_AFTER}"))


class DailyVolumeSinks:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.days = KeyedStore(spark, f"{self.folder}/days", DAY_SCHEMA, ["day"], ["as_of"])
        self.seen = SeenEvents(spark, f"{self.folder}/seen")
        self.side_path = f"{self.folder}/late_or_untimed"
        self.checkpoint = f"{self.folder}/_checkpoint"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold the new valid events of one batch of the feed into the per-day totals (idempotent per id)."""
        batch = self.seen.new_in(cleaning.valid_ratings(batch).filter("loaded_at IS NOT NULL"), batch_id).persist()
        self.seen.add(batch, batch_id)
        late = is_late(F.col("loaded_at"), F.col("ts"))
        KeyedStore(self.spark, self.side_path, MOVIE_RATINGS, [], []).write_batch(batch.filter(late), batch_id)
        counted = batch.filter(~late).groupBy(utc_date(F.col("ts")).alias("day")).agg(
            F.count(F.lit(1)).alias("dn"), F.sum(F.col("rating").cast("double")).alias("ds"))
        before = self.days.current_for(counted, below_batch=batch_id)
        merged = counted.join(before, "day", "left").select(
            "day", (F.coalesce("n", F.lit(0)) + F.col("dn")).cast("long").alias("n"),
            (F.coalesce("s", F.lit(0.0)) + F.col("ds")).alias("s"), F.lit(batch_id).cast("long").alias("as_of"))
        self.days.write_batch(merged, batch_id)
        batch.unpersist()

    def result(self) -> DataFrame:
        return self.days.current().select("day", F.col("n").alias("ratings"), (F.col("s") / F.col("n")).alias("avg_rating"))

    def side_output(self) -> DataFrame:
        """Rows left out of the counts: late arrivals and rows without ts."""
        return KeyedStore(self.spark, self.side_path, MOVIE_RATINGS, [], []).log().drop(BATCH_COLUMN)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and mean by event time, late (over seven days) and untimed rows set aside."""
    sinks = DailyVolumeSinks(spark, stream_folder(spark, "daily_volume", table_path(data_dir, "movie_ratings")))
    q = (read_stream(spark, data_dir, "movie_ratings").writeStream.foreachBatch(sinks.apply).option("checkpointLocation", sinks.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sinks.result()


# Hourly windows close once event time has moved this far past their end.
HOURLY_WATERMARK = "2 hours"


def hourly_counts(feed: DataFrame, watermark: str = HOURLY_WATERMARK) -> DataFrame:
    """Per movie and event-time hour, the number of distinct valid ratings, emitted once the hour closes.

    Ratings older than the watermark when they arrive are dropped, as a live
    dashboard would drop them; rows without a time cannot be placed.
    """
    valid = cleaning.valid_ratings(feed).filter(F.col("ts").isNotNull())
    # an exact re-delivery is the same rating event: count it once
    events = valid.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(
        ["user_id", "movie_id", "rating", "ts", "loaded_at"])
    counts = (events
              .groupBy(F.window("ts", "1 hour"), "movie_id")
              .agg(F.count(F.lit(1)).alias("ratings")))
    return counts.select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                         "movie_id", "ratings")


def _start_with_state_on_disk(spark: SparkSession, query: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB, so that a long backlog of open windows may outgrow memory."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # a stream takes over the settings of its session when it starts
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return query.start()
    finally:
        spark.conf.set(provider, before)


def stream_watermarked_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly windows per movie, appended to a Parquet sink and read back."""
    folder = stream_folder(spark, "hourly_counts", table_path(data_dir, "movie_ratings"))
    q = _start_with_state_on_disk(
        spark, hourly_counts(read_stream(spark, data_dir, "movie_ratings")).writeStream
        .format("parquet").outputMode("append")
        .option("path", f"{folder}/windows").option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True))
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/windows")


STREAM_DAILY_VOLUME_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, ts, loaded_at FROM movie_ratings
      WHERE rating IN (1, 2, 3, 4, 5) AND NOT isnan(rating)) t
WHERE ts IS NOT NULL AND loaded_at - ts <= INTERVAL 7 DAY
GROUP BY 1
"""


def genre_hourly_counts(feed: DataFrame, items: DataFrame, watermark: str = HOURLY_WATERMARK) -> DataFrame:
    """Per primary genre and event-time hour, distinct valid ratings of catalogued movies, emitted once the hour closes.

    The stream is joined with the static catalogue (movie_id, primary_genre);
    ratings of uncatalogued movies drop out.
    """
    valid = cleaning.valid_ratings(feed).filter(F.col("ts").isNotNull())
    events = valid.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(
        ["user_id", "movie_id", "rating", "ts", "loaded_at"])
    genres = events.select("movie_id", "ts").join(items.select("movie_id", "primary_genre"), "movie_id")
    counts = (genres
              .groupBy(F.window("ts", "1 hour"), "primary_genre")
              .agg(F.count(F.lit(1)).alias("ratings")))
    return counts.select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                         "primary_genre", "ratings")


def stream_genre_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly windows per primary genre for a live dashboard tile, appended to Parquet and read back."""
    from marquee.plans import common
    from marquee.sources.workspace import materialize

    items = materialize(common.items(spark, data_dir))
    folder = stream_folder(spark, "genre_hourly_counts", *(table_path(data_dir, t) for t in (
        "movie_ratings", "movie_catalog", "genre_names")))
    q = _start_with_state_on_disk(
        spark, genre_hourly_counts(read_stream(spark, data_dir, "movie_ratings"), items).writeStream
        .format("parquet").outputMode("append")
        .option("path", f"{folder}/windows").option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True))
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/windows")
