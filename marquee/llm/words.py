"""Flat word arrays for the vectorised text kernels, and the shared reading of text tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workspace import checkpoint_root

SLICE_BYTES = 8 << 20


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def all_columns(docs: DataFrame) -> list[Column]:
    """Every column of ``docs`` in order, also where a name holds a dot."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint under ``spark.checkpoint.dir``; it outlives any executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of many texts in one flat array.

    A word is a run of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return. ``codes`` numbers the words in reading
    order by their place in ``distinct``; text i owns codes[bounds[i]:bounds[i + 1]].
    A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        flat, owner = lists.flatten(), pc.list_parent_indices(lists)
        full = pc.greater(pc.binary_length(flat), 0)
        encoded = flat.filter(full).dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct = encoded.dictionary
        self.owner = owner.filter(full).to_numpy(zero_copy_only=False)
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rolling hash of every window of ``width`` consecutive 64-bit values.

    Prefix sums of value * base^position give each window's polynomial by one
    subtraction; multiplying with the inverse power moves it to position zero.
    """
    base, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers, dtype=np.uint64)])
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - width, inverse)]))
    return (sums[width:] - sums[:-width]) * back
