"""Error ranges against plain redraws, and daily sketches against exact counts."""

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.intervals import gain_intervals
from marquee.plans import modeling
from marquee.sources.schemas import MOVIE_RATINGS
from marquee.streaming.activity import DailyRaters


def test_ranges_equal_those_of_plain_redraws(spark):
    rng = np.random.default_rng(8)
    n = 3000
    truth, noise = rng.integers(1, 6, n).astype(float), rng.normal(size=(n, 2))
    good, poor = truth + 0.8 * noise[:, 0], truth + 0.8 * noise[:, 0] + 0.5 * noise[:, 1]
    rows = spark.createDataFrame(list(zip(range(n), *(x.tolist() for x in (truth, good, poor)))), "id long, y double, a double, b double")
    got = {r.predictor: r for r in gain_intervals(rows, "y", {"good": F.col("a"), "poor": F.col("b")}, ["id"]).collect()}
    draws = rng.integers(0, n, (4000, n))
    rmse = {name: np.sqrt(((p - truth) ** 2)[draws].mean(axis=1)) for name, p in (("good", good), ("poor", poor))}
    for name in rmse:
        for column, values in (("rmse", rmse[name]), ("gain", rmse[name] - rmse["good"])):
            low, high = np.percentile(values, (2.5, 97.5))
            assert abs(got[name][f"{column}_low"] - low) <= 0.1 * (high - low) + 1e-12
            assert abs(got[name][f"{column}_high"] - high) <= 0.1 * (high - low) + 1e-12
    assert np.isclose(got["poor"].gain, np.sqrt(np.mean((poor - truth) ** 2)) - np.sqrt(np.mean((good - truth) ** 2)))
    none = gain_intervals(rows.limit(0), "y", {"good": F.col("a")}, ["id"]).collect()
    assert [tuple(r) for r in none] == [("good", *[None] * 6)]


def test_gains_agree_with_the_metrics_of_each_predictor(spark, data_root):
    d = f"{data_root}/sf0.001"
    gains = {r.predictor: r for r in modeling.model_gain_intervals(spark, d).collect()}
    rmse = {r.predictor: r.rmse for r in modeling.baseline_metrics(spark, d).collect()} | {
        "als": modeling.als_test_metrics(spark, d).first().rmse}
    assert gains.keys() == rmse.keys() and all(np.isclose(gains[p].rmse, rmse[p], atol=1e-6) for p in rmse)
    assert all(r.rmse_low < r.rmse < r.rmse_high for r in gains.values())


def test_daily_sketches_in_any_order(spark, scratch):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 1, 1)
    # made-up ratings over 50 days, some invalid or without a time, delivered in three batches, one of them twice
    rows = [(int(rng.integers(0, 3000)), 1, float(rng.integers(0, 6)),
             None if i % 50 == 0 else start + dt.timedelta(days=int(rng.integers(0, 50) // 3 * 3), hours=23), start) for i in range(9000)]
    daily = DailyRaters(spark, f"{scratch}/daily")
    for batch_id, part in enumerate((rows[6000:], rows[:3000], rows[3000:6000], rows[:3000])):
        daily.apply(spark.createDataFrame(part, MOVIE_RATINGS), batch_id)
    daily.apply(spark.createDataFrame(rows[:3000], MOVIE_RATINGS), 3)
    daily.store.compact(1)
    users = defaultdict(set)
    for user, _, rating, ts, _ in rows:
        if ts and rating >= 1:
            users[ts.date()].add(user)
    got = {r.day: r for r in daily.result().collect()}
    assert got.keys() == users.keys()
    for day, row in got.items():
        for name, span in (("raters_1d", 1), ("raters_7d", 7), ("raters_30d", 30)):
            exact = len(set().union(*(users.get(day - dt.timedelta(days=k), set()) for k in range(span))))
            assert abs(row[name] - exact) <= max(3, 0.05 * exact)
