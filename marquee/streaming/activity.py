"""Users active per day, week and month, from one stored sketch per day.

A micro-batch adds a sketch of its users to each day that it holds ratings of, so
late rows count on their own day, copies change nothing, and earlier rows are never
read again. Sketches hold no user ids and merge without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import utc_date
from marquee.operators import cleaning
from marquee.sources.keyed_store import KeyedStore
from marquee.sources.tables import read_stream, table_path
from marquee.sources.workspace import stream_folder

#: Size of a sketch as a power of two; 14 keeps the usual error below one percent.
LG_K = 14
SPANS = {"raters_1d": 1, "raters_7d": 7, "raters_30d": 30}
COMPACT_EVERY = 20

SKETCH_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("raters", T.BinaryType())])


class DailyRaters:
    def __init__(self, spark: SparkSession, folder: str):
        self.store = KeyedStore(spark, f"{folder.rstrip('/')}/days", SKETCH_SCHEMA, [], [])
        self.checkpoint = f"{folder.rstrip('/')}/_checkpoint"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a sketch of the users of every day in one micro-batch; safe to repeat."""
        timed = cleaning.valid_ratings(batch).filter(F.col("ts").isNotNull())
        self.store.write_batch(timed.groupBy(utc_date(F.col("ts")).alias("day")).agg(
            F.hll_sketch_agg("user_id", LG_K).alias("raters")), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.store.compact(batch_id)

    def result(self) -> DataFrame:
        """Per day with ratings, the users of the 1, 7 and 30 days that end with it."""
        days = self.store.log().groupBy("day").agg(F.hll_union_agg("raters").alias("raters"))
        later = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS.values()) - 1)))
        spread = days.withColumn("later", later).select(F.date_add("day", F.col("later")).alias("day"), "later", "raters")
        merged = spread.groupBy("day").agg(F.count_if(F.col("later") == 0).alias("own"), *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < span, F.col("raters")))).alias(name)
            for name, span in SPANS.items()])
        return merged.filter("own > 0").select("day", *SPANS)


def active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the new files of the rating feed and return the approximate number of users active per day, week and month."""
    daily = DailyRaters(spark, stream_folder(spark, "daily_raters", table_path(data_dir, "movie_ratings")))
    (read_stream(spark, data_dir, "movie_ratings").writeStream.foreachBatch(daily.apply)
     .option("checkpointLocation", daily.checkpoint).trigger(availableNow=True).start().awaitTermination())
    return daily.result()
