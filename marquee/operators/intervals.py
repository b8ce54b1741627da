"""How sure an evaluation is: percentile ranges over redraws of its test rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kernel runs in executor Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Blocks that the test rows are hashed into. The spread over redrawn blocks is that over redrawn
#: rows to within a percent or so, and the blocks of any number of rows fit into one task.
BLOCKS = 20_000
REDRAWS = 2_000
RANGE = (2.5, 97.5)

GAINS = ("predictor string, rmse double, rmse_low double, rmse_high double, "
         "gain double, gain_low double, gain_high double")


def _redraw(names: list[str], redraws: int, seed: int):
    """Kernel: redraw the blocks (block, n, squares) with Poisson weights and measure all predictors on each draw."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["block"])
        if not rows:
            return
        sums = np.array([[r["n"], *r["squares"]] for r in rows])
        rng = np.random.default_rng(seed)
        drawn = np.vstack([rng.poisson(1.0, (min(100, redraws - i), len(rows))) @ sums for i in range(0, redraws, 100)])
        drawn = np.sqrt(drawn[:, 1:] / np.maximum(drawn[:, :1], 1))
        total = sums.sum(axis=0)
        rmse = np.sqrt(total[1:] / total[0])
        gains = drawn - drawn[:, :1]
        columns = [names, rmse, *np.percentile(drawn, RANGE, axis=0), rmse - rmse[0], *np.percentile(gains, RANGE, axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                         names=[field.split()[0] for field in GAINS.split(", ")])

    return run


def gain_intervals(scored: DataFrame, label: str, predictors: Mapping[str, Column], keys: list[str],
                   redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """RMSE of several predictions of ``label`` on the same rows, and the first one's gain over the others, with 95% ranges.

    Rows are summed up in blocks by a hash of ``keys``, in one pass with partial
    sums; only the blocks are redrawn. Without rows all numbers are null.
    """
    squares = [F.sum((p - F.col(label)) ** 2) for p in predictors.values()]
    blocks = scored.groupBy(F.pmod(F.xxhash64(*keys), F.lit(BLOCKS)).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*squares).alias("squares"))
    ranges = blocks.repartition(1).mapInArrow(_redraw(list(predictors), redraws, seed), GAINS)
    names = scored.sparkSession.createDataFrame([(name,) for name in predictors], "predictor string")
    return names.join(ranges, "predictor", "left")
