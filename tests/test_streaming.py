"""Streaming jobs: several micro-batches, a stop and restart, and a replayed batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from marquee.operators import recommend as rec
from marquee.plans import serving
from marquee.sources.schemas import LOOKUPS, MOVIE_RATINGS
from marquee.sources.tables import read_table
from marquee.streaming import event_time, requests

T0 = dt.datetime(2021, 3, 1)


def write_parts(spark, df, folder, cuts):
    """Write ``df`` as one Parquet file per loaded_at range (one file = one micro-batch)."""
    edges = [None] + cuts + [None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("loaded_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("loaded_at") < edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def feed_stream(spark, folder):
    return spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1).parquet(folder)


def same(a, b):
    return sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def hand_feed(spark):
    # made-up feed rows for the test: re-deliveries, re-ratings, late and invalid rows
    d = dt.timedelta
    rows = [
        (1, 10, 3.0, T0, T0), (1, 10, 3.0, T0, T0),  # re-delivered
        (1, 11, 5.0, T0, T0 + d(hours=1)), (9, 9, None, T0, T0 + d(hours=1)),
        (1, 10, 4.0, T0 + d(days=2), T0 + d(days=2)),  # re-rating moves a count from 3 to 4
        (1, 11, 1.0, T0 - d(days=5), T0 + d(days=3)),  # older rating arriving late: ignored
        (2, 10, 2.0, None, T0 + d(days=3)), (2, 10, 5.0, T0, T0 + d(days=9)),  # null ts is older
        (3, 12, 4.5, T0, T0 + d(days=9)), (3, 12, 2.0, T0 - d(days=20), T0 + d(days=9)),  # late by loaded_at - ts
    ]
    return spark.createDataFrame(rows, MOVIE_RATINGS)


def test_daily_volume_ignores_late_rows_and_redeliveries(spark, scratch):
    feed = hand_feed(spark)
    src = f"{scratch}/feed"
    write_parts(spark, feed, src, [T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=4)])
    sinks = event_time.DailyVolumeSinks(spark, f"{scratch}/out")
    q = feed_stream(spark, src).writeStream.foreachBatch(sinks.apply).option("checkpointLocation", sinks.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.day, r.ratings, r.avg_rating) for r in sinks.result().collect())
    d0, d2 = T0.date(), (T0 + dt.timedelta(days=2)).date()
    # counted: (1,10,3) once, (1,11,5), (1,10,4) on day 2, (1,11,1) is 8 days late, (2,10,5) is 9 days late
    assert got == [(d0, 2, 4.0), (d2, 1, 4.0)]
    side = sorted((r.user_id, r.movie_id) for r in sinks.side_output().collect())
    assert side == [(1, 11), (2, 10), (2, 10), (3, 12)]
    # the last batch runs again, and the whole feed is delivered once more
    sinks.apply(feed.filter(F.col("loaded_at") >= T0 + dt.timedelta(days=4)), 2)
    sinks.apply(feed, 3)
    assert sorted((r.day, r.ratings, r.avg_rating) for r in sinks.result().collect()) == got
    assert sinks.side_output().count() == len(side)


def test_a_batch_reads_only_stored_events_of_its_own_time(spark, scratch):
    # made-up events, a year of them stored before
    def events(*days):
        at = [T0 + dt.timedelta(days=d) for d in days]
        return spark.createDataFrame([(d, 10, 4.0, t, t) for d, t in zip(days, at)], MOVIE_RATINGS)

    seen = event_time.SeenEvents(spark, f"{scratch}/seen")
    seen.add(seen.new_in(events(*range(365)), 0), 0)
    new = seen.new_in(events(200, 201, 400), 1)
    assert [r.user_id for r in new.collect()] == [400]
    assert len(seen._stored(*[int((T0 + dt.timedelta(days=200)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)] * 2, 1)
               .inputFiles()) == 1


def test_request_stream_answers_each_request_once(spark, scratch):
    # made-up lists and requests for the test
    lists = spark.createDataFrame([(5, i, 100 + i, f"t{i}", "Drama", 5.0 - i / 10) for i in range(1, 11)],
                                  "user_id long, rank int, movie_id long, title string, primary_genre string, score double")
    reqs = [(1, T0, "recommend", 5, 3, None, None), (1, T0, "recommend", 5, 3, None, None),
            (2, T0 + dt.timedelta(hours=1), "similar", None, None, None, "x"),
            (3, T0 + dt.timedelta(hours=2), "recommend", 6, None, [], None),
            (4, T0 + dt.timedelta(hours=3), "recommend", 5, None, ["Drama"], None)]
    df = spark.createDataFrame(reqs, LOOKUPS)
    src = f"{scratch}/lookups"
    for lo, hi in [(0, 2), (2, 5)]:
        part = df.filter(F.col("request_id").between(lo, hi - 1) if lo else F.col("request_id") <= 1)
        part.coalesce(1).write.mode("append").parquet(src)
    df.filter("request_id = 1").coalesce(1).write.mode("append").parquet(src)  # delivered again later
    stream = spark.readStream.schema(LOOKUPS).option("maxFilesPerTrigger", 1).parquet(src)
    sink = requests.serve_stream(spark, stream, lists, f"{scratch}/out")
    got = sorted((r.request_id, r.position) for r in sink.result().collect())
    want = sorted((r.request_id, r.position) for r in rec.serve(rec.recommend_requests(df), lists).collect())
    assert got == want and len([g for g in got if g[0] == 1]) == 3


def test_daily_volume_keeps_events_of_files_that_arrive_out_of_order(spark, scratch):
    # made-up ratings, one file a day, the oldest delivered last
    src = f"{scratch}/feed"
    for days in (60, 30, 0):
        at = T0 + dt.timedelta(days=days)
        rows = [(1, 10, 4.0, at, at), (2, 10, 2.0, at - dt.timedelta(days=20), at)]
        spark.createDataFrame(rows, MOVIE_RATINGS).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1).parquet(src)
    sinks = event_time.DailyVolumeSinks(spark, f"{scratch}/out")
    (stream.writeStream.foreachBatch(sinks.apply)
     .option("checkpointLocation", sinks.checkpoint).trigger(availableNow=True).start().awaitTermination())
    assert sorted((r.day - T0.date()).days for r in sinks.result().collect()) == [0, 30, 60]
    assert sinks.side_output().count() == 3


def test_streamed_answers_follow_replaced_ratings(spark, data_root, scratch):
    for name in ("movie_ratings", "movie_catalog", "genre_names", "lookups"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    first = requests.stream_serve_requests(spark, scratch).count()
    # made-up replacement: every rating turned around
    turned = read_table(spark, f"{data_root}/sf0.001", "movie_ratings").withColumn("rating", (6 - F.col("rating")).cast("float"))
    turned.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/movie_ratings.parquet")
    assert first > 0 and same(requests.stream_serve_requests(spark, scratch), serving.serve_recommendations(spark, scratch))
