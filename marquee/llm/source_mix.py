"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. Whole multiples of a source are certain:
each of its documents is taken that often. What then lacks to the target is
drawn from the source without replacement: documents are ranked by their random
odds divided by their odds of inclusion, and taken in that order until the
target is reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import read_text_table, text_slices
from marquee.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source's ranking whose words are summed before single documents are looked at.
RANK_BUCKETS = 1 << 14
#: Times that the words lacking after the last document drawn are filled up with shorter ones.
FILLS = 4


def longer_first(size: Column) -> Column:
    """Odds that favour long documents a little: they hold more context for each repetition."""
    return F.log2(size + 2)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of every document (doc_id, source, text): (doc_id, source, size). A null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = pc.fill_null(pc.count_substring_regex(batch.column("text"), WORD), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), words.cast(pa.int64())],
                                             names=["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, source string, size long")


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, take ``weights`` in turn, again and again."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source").distinct().select(
        "source", F.get(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights)).alias("weight"))


def source_targets(totals: DataFrame, most_copies: int) -> DataFrame:
    """Share all words among the sources (source, source_size, weight) by weight: adds ``target``.

    No target exceeds ``most_copies`` times its source; the excess goes to the
    others by weight. A source with a null weight gets nothing. The sources are
    lined up by how soon they are full. The words per weight that are left once all
    before one are full grow up to the true level and shrink beyond it, so their
    maximum is that level. One row per source meets in one task.
    """
    full = F.when(F.col("weight").isNotNull(), F.col("source_size") * float(most_copies))
    line = Window.orderBy(full / F.col("weight"), "source")
    before = F.coalesce(F.sum(full).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (totals.withColumn("level", (F.sum("source_size").over(everything) - before) / others)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.coalesce(F.when(full.isNotNull(), F.least(full, F.col("level") * F.col("weight"))),
                                             F.lit(0.0))).drop("level"))


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")


def _rank(odds: Callable[[Column], Column], seed: int) -> Column:
    """A document's place in its source's ranking, between 0 and 1: r / (1 + r) of its ranking value r."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / 2.0 ** 53
    share = F.greatest(F.col("target") / F.greatest("source_size", F.lit(1)) - F.col("whole"), F.lit(1e-12))
    value = chance / (1 - chance) / (share / F.greatest(1 - share, F.lit(1e-12)) * odds(F.col("size")))
    return value / (1 + value)


def _draw(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Move every source's ``drawn_to`` on, over documents no longer than ``gap``, until these would exceed ``gap``.

    The words of whole rank buckets are summed first; only the bucket in which
    the gap closes is looked at by document. Documents of equal rank stay together.
    """
    free = ranked.where("rank > drawn_to AND size <= gap").withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS))
    in_order = Window.partitionBy("source").orderBy("bucket")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    buckets = free.groupBy("source", "gap", "bucket").agg(F.sum("size").alias("words"), F.max("rank").alias("last"))
    closing = F.when(F.sum("words").over(in_order) > F.col("gap"), F.struct(
        "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words"), F.max("last").over(earlier).alias("rank")))
    edges = (buckets.select("source", "words", closing.alias("closing"))
             .groupBy("source").agg(F.min("closing").alias("edge"), F.sum("words").alias("all_words")))
    inside = (_with_sources(free, edges).where("bucket = edge.bucket")
              .withColumn("upto", F.col("edge.words") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
              .where("upto <= gap").groupBy("source").agg(F.max("rank").alias("last"), F.max("upto").alias("words")))
    named = [t.withColumnRenamed("source", name) for t, name in ((edges, "_edge"), (inside, "_inside"))]
    joined = (sources.join(named[0], sources["source"].eqNullSafe(named[0]["_edge"]), "left")
              .join(named[1], sources["source"].eqNullSafe(named[1]["_inside"]), "left"))
    # without an edge, all documents that are short enough fit together
    all_fit = F.col("edge").isNull()
    upto = F.when(all_fit, F.lit(1.0)).otherwise(F.coalesce("last", "edge.rank", "drawn_to"))
    words = F.when(all_fit, F.coalesce("all_words", F.lit(0))).otherwise(F.coalesce("words", "edge.words"))
    step = F.struct(F.col("drawn_to").alias("after"), upto.alias("upto"), F.col("gap").alias("longest"))
    return joined.select("source", "source_size", "target", "whole", (F.col("gap") - words).alias("gap"),
                         upto.alias("drawn_to"), F.concat("steps", F.array(step)).alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame, most_copies: int = 3,
                odds: Callable[[Column], Column] = longer_first, seed: int = 0) -> DataFrame:
    """How often a mix takes every document (doc_id, source, text), for source weights (source, weight).

    Returns doc_id, source, size (words), source_size, target (words of the
    source in the mix), copies and taken (size times copies), one row per input
    row. The mix is as large as all documents together. A source without a weight,
    or whose weight isn't positive, is left out: its target is 0. ``odds`` gives a
    document's odds of being drawn, relative to others of its source, from its size.

    A null source is a source of its own; null and empty texts have size 0 and
    nothing taken. Rows that share doc_id and size are drawn together. Other
    columns are ignored. The same rows and seed give the same mix.
    """
    sizes = materialize(document_sizes(docs))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = weights.where("weight > 0").groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
    known = totals.join(weighed, totals["source"].eqNullSafe(weighed["_source"]), "left").drop("_source")
    targets = source_targets(known, most_copies)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = materialize(targets.select(
        "source", "source_size", "target", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("gap"),
        F.lit(-1.0).alias("drawn_to"),
        F.array().cast("array<struct<after double, upto double, longest double>>").alias("steps")))
    for _ in range(FILLS):
        ranked = _with_sources(sizes, sources).withColumn("rank", _rank(odds, seed))
        sources = materialize(_draw(ranked, sources))
    drawn = F.exists("steps", lambda s: (F.col("rank") > s.after) & (F.col("rank") <= s.upto) & (F.col("size") <= s.longest))
    copies = F.col("whole") + F.when(drawn, 1).otherwise(0)
    return (_with_sources(sizes, sources).withColumn("rank", _rank(odds, seed)).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each repeated as often as ``mix`` (doc_id, copies) takes it. doc_id has to be unique."""
    copies = mix.select(F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(copies, docs["doc_id"] == copies["_doc_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs["*"]))


def weighted_mix(spark: SparkSession, data_dir: str, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Mix the documents table, its sources weighing ``weights`` in turn, with three copies of a document at most."""
    docs = read_text_table(spark, data_dir, "documents")
    return mix_sources(docs, weights_in_turn(docs, weights)).select("doc_id", "size", "source_size", "target", "taken")
