"""Cleaning and splitting against brute-force Python on random small feeds with odd rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.columns import pair_hash
from marquee.operators import cleaning
from marquee.operators import split as splits
from marquee.sources.schemas import MOVIE_RATINGS

T0 = dt.datetime(2020, 1, 1)
RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0, None, float("nan"), 0.0, 6.0, 2.5, -1.0]
TIMES = [None, T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)]

rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.sampled_from(RATINGS), st.sampled_from(TIMES),
                          st.sampled_from(TIMES[1:])), min_size=0, max_size=25)


def valid(r):
    return r is not None and not math.isnan(r) and r in (1.0, 2.0, 3.0, 4.0, 5.0)


def brute_clean(feed):
    best = {}
    for u, m, r, ts, _ in feed:
        if not valid(r):
            continue
        key = (ts is not None, ts or T0, r)
        if (u, m) not in best or key > best[(u, m)][0]:
            best[(u, m)] = (key, r, ts)
    return {k: (v[1], v[2]) for k, v in best.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=rows)
def test_clean_and_quarantine_match_brute_force(spark, feed):
    df = spark.createDataFrame(feed, MOVIE_RATINGS)
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in cleaning.clean_ratings(df).collect()}
    assert got == brute_clean(feed)
    bad = cleaning.quarantine_ratings(df).count()
    assert bad == sum(1 for row in feed if not valid(row[2]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(1, 40), min_size=1, max_size=6))
def test_stratified_split_cut_per_user(spark, sizes):
    data = [(u, m, 3.0) for u, n in enumerate(sizes) for m in range(n)]
    clean = spark.createDataFrame(data, "user_id long, movie_id long, rating double")
    split = splits.stratified_split(clean, bucket_bits=2)
    per_user = {r.user_id: r.train for r in split.groupBy("user_id").agg(
        F.sum(F.col("is_train").cast("int")).alias("train")).collect()}
    assert per_user == {u: math.ceil(0.8 * n - 1e-9) for u, n in enumerate(sizes)}
    hashed = clean.select("user_id", "movie_id", pair_hash(42, F.col("user_id"), F.col("movie_id")).alias("h")).collect()
    order = {}
    for r in sorted(hashed, key=lambda r: (r.user_id, r.h, r.movie_id)):
        order.setdefault(r.user_id, []).append(r.movie_id)
    train = {(r.user_id, r.movie_id) for r in split.filter("is_train").collect()}
    assert train == {(u, m) for u, ms in order.items() for m in ms[:math.ceil(0.8 * len(ms) - 1e-9)]}
