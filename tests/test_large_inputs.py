"""Jobs whose intermediate data grows much faster than memory."""

from pyspark.sql import functions as F

from marquee.operators import similarity
from marquee.sources.tables import table_path
from marquee.sources.workspace import stream_folder
from marquee.streaming.event_time import stream_watermarked_hourly_counts


def test_tasks_that_count_pairs_are_sized_by_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TASK_PAIRS", 100)
    lists = spark.range(500).select((F.col("id") % 50).alias("user_id"), F.floor(F.col("id") / 50).alias("movie_id"),
                                    F.lit(1.0).alias("score"), F.lit("t").alias("title"), F.lit("g").alias("primary_genre"))
    co = similarity.co_recommended(lists)
    # 50 lists of 10 movies form 4,500 pairs
    tasks = max(45, spark.sparkContext.defaultParallelism)
    assert f", {tasks}), REPARTITION_BY_NUM" in co._jdf.queryExecution().toString()
    assert {(r.co_count, r.similarity_pct) for r in co.collect()} == {(50, 100)} and co.count() == 90


def test_open_windows_are_kept_on_disk(spark, data_root):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before, data = spark.conf.get(provider), f"{data_root}/sf0.001"
    assert stream_watermarked_hourly_counts(spark, data).count() > 0
    folder = stream_folder(spark, "hourly_counts", table_path(data, "movie_ratings"))
    with open(f"{folder}/_checkpoint/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(provider) == before
