"""Dense numbering of a whole DataFrame without a single-task window.

A global ``row_number`` pulls every row into one task. Both helpers here cut
the rows into buckets of bounded size by a deterministic rule, count each
bucket (a small aggregate), take running offsets over those few counts, and
number rows inside their own bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROWS_PER_BUCKET = 1_000_000
# sampled values per bucket when choosing range boundaries
SAMPLES_PER_BUCKET = 20


def _with_offsets(tagged: DataFrame, order_col: str, name: str, base: int) -> DataFrame:
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    out = tagged.join(F.broadcast(offsets), "_bucket").withColumn(name, (F.col("_offset") + within + (base - 1)).cast("int"))
    return out.drop("_bucket", "_offset")


def numbered(df: DataFrame, order_col: str, name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` (values must be distinct and non-null).

    Buckets are ranges of ``order_col`` whose boundaries come from a small
    sample, so numbering inside a bucket plus the bucket's offset is the
    global position.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return df.withColumn(name, F.row_number().over(Window.orderBy(order_col)))
    fraction = min(1.0, buckets * SAMPLES_PER_BUCKET / n)
    sample = sorted(r[0] for r in df.select(order_col).sample(False, fraction, seed=17).collect())
    step = max(1, len(sample) // buckets)
    bounds = sorted(set(sample[step::step]))
    x = F.col(order_col)
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= x))
    return _with_offsets(df.withColumn("_bucket", bucket), order_col, name, 1)


def dense_ids(df: DataFrame, id_col: str, name: str, start: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number distinct ids ``start .. start + n - 1``; which id gets which number is a
    deterministic function of the ids (hash bucket, then id order)."""
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets)))
    return _with_offsets(tagged, id_col, name, start)
