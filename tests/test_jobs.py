"""Jobs without a SQL statement of their answer: laws, brute force and held-out accuracy."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F
from marquee.operators import recommend as rec
from marquee.plans import batch, common, modeling, profiling, recommending
from marquee.sources.schemas import MOVIE_RATINGS
from marquee.streaming import event_time


def test_approximate_aggregates_stay_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = profiling.approx_activity_summary(spark, d).first()
    counts = sorted(r.num_ratings for r in profiling.user_stats(spark, d).collect())
    n = len(counts)
    ranks = [i for i, c in enumerate(counts, start=1) if c == approx.approx_median]
    assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
    assert (approx.min_ratings, approx.max_ratings) == (counts[0], counts[-1])
    exact = dict(common.clean_ratings(spark, d).join(common.items(spark, d), "movie_id")
                 .groupBy("primary_genre").agg(F.count_distinct("user_id")).collect())
    est = dict(profiling.approx_distinct_raters_per_genre(spark, d).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_unseen_lists_and_rated_pairs_by_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    uf, mf = modeling.trained_factors(spark, d)
    U = {r.user_id: np.array(r.features, dtype=np.float64) for r in uf.collect()}
    V = {r.movie_id: np.array(r.features, dtype=np.float64) for r in mf.collect()}
    catalogued = {r.movie_id for r in common.items(spark, d).select("movie_id").collect()}
    rated = {(r.user_id, r.movie_id) for r in common.clean_ratings(spark, d).collect()}
    got = {}
    for r in recommending.recommend_unseen(spark, d).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.predicted_rating))
    for u, vec in U.items():
        cands = [m for m in V if m in catalogued and (u, m) not in rated]
        scores = {m: float(np.float32(V[m] @ vec)) for m in cands}
        want = sorted(cands, key=lambda m: (-scores[m], m))[:10]
        lst = [m for _, m, _ in sorted(got.get(u, []))]
        assert lst == want
    lists = recommending.top_n_lists(spark, d)
    train = {(r.user_id, r.movie_id) for r in common.hash_split(spark, d).filter("is_train").collect()}
    rows = [(r.user_id, r.movie_id) for r in lists.collect()]
    hit = [p for p in rows if p in train]
    row = recommending.rated_pairs_in_lists(spark, d).first()
    assert (row.list_rows, row.rated_rows, row.users_affected) == (len(rows), len(hit), len({u for u, _ in hit}))


def test_sample_users_are_the_ranked_positions(spark, data_root):
    d = f"{data_root}/sf0.01"
    ids = sorted(r.user_id for r in common.profiles(spark, d).select("user_id").collect())
    want = {ids[p - 1] for p in rec.SAMPLE_USER_POSITIONS if p <= len(ids)}
    got = {r.user_id for r in rec.sample_users(common.profiles(spark, d)).collect()}
    assert got == want


def test_convergence_and_tuning_laws(spark, data_root):
    d = f"{data_root}/sf0.001"
    curve = {r.iterations: r for r in modeling.convergence_curve(spark, d).collect()}
    assert sorted(curve) == list(range(1, 16))
    assert all(math.isfinite(r.train_rmse) and r.train_rmse > 0 and r.test_rmse > 0 for r in curve.values())
    assert curve[15].train_rmse <= curve[1].train_rmse
    metrics = modeling.als_test_metrics(spark, d).first()
    assert math.isclose(curve[15].test_rmse, metrics.rmse, rel_tol=1e-6)
    grid = modeling.tune_als(spark, d).collect()
    assert len(grid) == 9 and sum(r.best for r in grid) == 1
    best = min(grid, key=lambda r: (r.val_rmse, r.rank, r.reg_param))
    assert [r for r in grid if r.best][0] == best


def test_missing_ratings_stop_the_batch_run(spark, scratch):
    try:
        batch.batch_recommender_run(spark, scratch)
    except FileNotFoundError as e:
        assert "movie_ratings" in str(e)
    else:
        raise AssertionError("expected a missing-input error")


def test_hourly_windows_close_behind_the_watermark(spark, scratch):
    t0 = dt.datetime(2022, 5, 1, 10, 0)
    h = dt.timedelta(hours=1)
    first = [(1, 7, 4.0, t0 + dt.timedelta(minutes=5), t0), (2, 7, 5.0, t0 + dt.timedelta(minutes=50), t0),
             (2, 7, 5.0, t0 + dt.timedelta(minutes=50), t0),  # re-delivered
             (3, 8, 3.0, t0 + h, t0 + h), (4, 7, 2.5, t0, t0)]
    second = [(5, 7, 4.0, t0 + 5 * h, t0 + 5 * h)]
    third = [(7, 9, 4.0, t0 + 6 * h, t0 + 6 * h)]
    # late events are judged against the watermark of the batch before: this one arrives two batches later
    fourth = [(6, 7, 1.0, t0 + dt.timedelta(minutes=20), t0 + 6 * h)]
    src = f"{scratch}/feed"
    for rows in (first, second, third, fourth):
        spark.createDataFrame(rows, MOVIE_RATINGS).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1).parquet(src)
    q = (event_time.hourly_counts(stream).writeStream.format("memory").queryName("hourly_test")
         .outputMode("append").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.hour_start, r.movie_id, r.ratings) for r in spark.table("hourly_test").collect())
    # the 10:00 window of movie 7 closed with two valid ratings; the 10:20 rating came after the watermark reached 13:00
    assert (t0, 7, 2) in got and (t0 + h, 8, 1) in got
    assert all(not (hs == t0 and m == 7 and n != 2) for hs, m, n in got)


def test_genre_hours_count_catalogued_ratings(spark, scratch):
    # made-up catalogue and feed rows for the test
    items = spark.createDataFrame([(7, "Drama"), (8, "War")], "movie_id long, primary_genre string")
    t0 = dt.datetime(2022, 5, 1, 10, 0)
    h = dt.timedelta(hours=1)
    src = f"{scratch}/feed"
    for rows in ([(1, 7, 4.0, t0, t0), (2, 8, 5.0, t0 + dt.timedelta(minutes=9), t0), (3, 99, 5.0, t0, t0),
                  (4, 7, 0.0, t0, t0)],
                 [(5, 7, 4.0, t0 + 5 * h, t0 + 5 * h)]):
        spark.createDataFrame(rows, MOVIE_RATINGS).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1).parquet(src)
    q = (event_time.genre_hourly_counts(stream, items).writeStream.format("memory").queryName("genre_hours")
         .outputMode("append").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.hour_start, r.primary_genre, r.ratings) for r in spark.table("genre_hours").collect())
    assert got == [(t0, "Drama", 1), (t0, "War", 1)]


def test_unseen_serving_follows_the_serving_rules(spark, data_root):
    d = f"{data_root}/sf0.001"
    served = recommending.serve_unseen_requests(spark, d).collect()
    lists = {(r.user_id, r.movie_id): r for r in recommending.unseen_lists(spark, d).collect()}
    reqs = {r.request_id: r for r in rec.recommend_requests(spark.read.parquet(f"{d}/lookups.parquet")).collect()}
    by_req = {}
    for r in served:
        by_req.setdefault(r.request_id, []).append(r)
    for rid, rows in by_req.items():
        q = reqs[rid]
        assert len(rows) <= min(10, q.top_n or 10)
        assert sorted(x.position for x in rows) == list(range(1, len(rows) + 1))
        for x in rows:
            assert (q.user_id, x.movie_id) in lists
            if q.genres:
                assert x.primary_genre in q.genres


def test_id_index_extends_across_inputs(spark, data_root, scratch):
    from marquee.plans.ingest import extend_id_index

    path = f"{scratch}/index"
    small = common.clean_ratings(spark, f"{data_root}/sf0.001")
    first = {(r.kind, r.id): r.idx for r in extend_id_index(spark, small, path).collect()}
    again = {(r.kind, r.id): r.idx for r in extend_id_index(spark, small, path).collect()}
    assert again == first
    bigger = common.clean_ratings(spark, f"{data_root}/sf0.01").unionByName(small)
    grown = {(r.kind, r.id): r.idx for r in extend_id_index(spark, bigger, path).collect()}
    assert all(grown[k] == v for k, v in first.items())
    for kind in ("user", "movie"):
        idx = sorted(v for (k, _), v in grown.items() if k == kind)
        assert idx == list(range(len(idx)))


def test_factor_neighbours_answer_requests_by_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    _, mf = modeling.trained_factors(spark, d)
    vectors = {r.movie_id: np.array(r.features, float) for r in mf.collect()}
    unit = {m: v / np.linalg.norm(v) for m, v in vectors.items() if v.any()}
    catalogued = {r.movie_id for r in common.items(spark, d).collect()}
    got = {}
    for r in recommending.similar_by_factors_for_lookups(spark, d).orderBy("request_id", "position").collect():
        assert math.isclose(r.cosine, unit[r.seed_movie_id] @ unit[r.movie_id], abs_tol=1e-5) and abs(r.cosine) <= 1
        got.setdefault((r.request_id, r.seed_movie_id), []).append(r.movie_id)
    want = {}
    for r in profiling.resolve_titles(spark, d).filter("movie_id IS NOT NULL").collect():
        if r.movie_id in unit:
            others = [m for m in unit if m in catalogued and m != r.movie_id]
            cosine = {m: round(float(unit[r.movie_id] @ unit[m]), 12) for m in others}
            want[r.request_id, r.movie_id] = sorted(others, key=lambda m: (-cosine[m], m))[:10]
    assert want and got == want


def test_genre_diversity_of_lists(spark):
    lists = spark.createDataFrame([(1, g) for g in ("Action", "Drama", "Action", "Comedy")] + [(2, "Unknown")],
                                  "user_id long, primary_genre string")
    assert {tuple(r) for r in rec.genre_diversity(lists).collect()} == {(1, 3, 0.5), (2, 1, 1.0)}


def test_saved_model_reproduces_the_test_predictions(spark, data_root):
    d = f"{data_root}/sf0.001"
    model, users, movies = modeling.saved_model(spark, d)
    want = {(r.user_id, r.movie_id): r.prediction for r in modeling.als_test_predictions(spark, d).collect()}
    test = common.hash_split(spark, d).filter("NOT is_train").join(users, "user_id").join(movies, "movie_id")
    got = {(r.user_id, r.movie_id): r.prediction for r in model.transform(test).collect()}
    assert want and got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-4) for k in want)
