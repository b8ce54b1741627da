"""Answering dashboard recommendation requests as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators import recommend as rec
from marquee.sources.keyed_store import BATCH_COLUMN, KeyedStore
from marquee.sources.tables import read_stream, table_path
from marquee.sources.workspace import materialize, checkpoint_root, stream_folder

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("primary_genre", T.StringType()), T.StructField("score", T.DoubleType()),
])


class RequestAnswers:
    """Answers appended per micro-batch; requests answered in earlier batches are skipped."""

    def __init__(self, spark: SparkSession, folder: str, lists: DataFrame):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/answers"
        self.checkpoint = f"{folder.rstrip('/')}/_checkpoint"
        self.lists = lists
        self.store = KeyedStore(spark, self.path, ANSWER_SCHEMA, [], [])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Answer this batch's new requests; requests answered by earlier batches are skipped."""
        requests = rec.recommend_requests(batch.dropDuplicates(["request_id"]))
        answered = (self.store.log(below_batch=batch_id).select("request_id")
                    .join(requests.select("request_id"), "request_id", "left_semi").distinct())
        todo = requests.join(answered, "request_id", "left_anti")
        self.store.write_batch(rec.serve(todo, self.lists), batch_id)

    def result(self) -> DataFrame:
        return self.store.log().drop(BATCH_COLUMN)


def serve_stream(spark: SparkSession, lookups: DataFrame, lists: DataFrame, folder: str) -> RequestAnswers:
    """Run the request stream to the end of its input against fixed ``lists``."""
    sink = RequestAnswers(spark, folder, lists)
    q = (lookups.writeStream.foreachBatch(sink.apply)
         .option("checkpointLocation", sink.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return sink


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer streamed recommendation requests against fixed stored lists; returns all answers."""
    from marquee.plans.serving import stored_lists

    checkpoint_root(spark)
    # the stored lists stay fixed while the stream runs
    lists = materialize(stored_lists(spark, data_dir))
    sink = serve_stream(spark, read_stream(spark, data_dir, "lookups"), lists,
                        stream_folder(spark, "serve_stream", *(table_path(data_dir, t) for t in (
                            "lookups", "movie_ratings", "movie_catalog", "genre_names"))))
    return sink.result()


def _batch_sql():
    from marquee.plans import serving

    return serving.SERVE_RECOMMENDATIONS_SQL


# After the whole request log has streamed in, the answers equal the batch answers.
STREAM_SERVE_REQUESTS_SQL = _batch_sql()
