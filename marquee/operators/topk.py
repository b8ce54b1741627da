"""Per-group and global top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` against a literal lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
    ``n`` rows per group: a group holding a third of the data still reaches its
    reducer as a few rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(n))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` rows, numbered 1..n.

    ``orderBy().limit(n)`` runs as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; the numbering happens on those ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))
