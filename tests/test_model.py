"""Laws of the trained factor model on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import model as m
from marquee.operators import split as splits
from marquee.plans import common, modeling


FITTED_MODEL = {}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    split = common.hash_split(spark, data_dir)
    train = modeling.fixed_train(spark, split)
    prepared = m.prepare_als_input(train)
    model, uf, mf, _ = m.fit_prepared(prepared, m.AlsParams())
    FITTED_MODEL["als"] = model
    return split, train, prepared, uf, mf


def test_user_vectors_solve_the_normal_equations(fitted):
    _, train, _, uf, mf = fitted
    user = train.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    rows = train.filter(F.col("user_id") == user).join(mf, "movie_id").collect()
    v = np.array([r.features for r in rows], dtype=np.float64)
    r = np.array([r.rating for r in rows], dtype=np.float64)
    lam, n = 0.1, len(rows)
    u = np.linalg.solve(v.T @ v + lam * n * np.eye(v.shape[1]), v.T @ r)
    got = np.array(uf.filter(F.col("user_id") == user).first().features, dtype=np.float64)
    assert np.linalg.norm(got - u) / np.linalg.norm(u) < 1e-4


def test_model_beats_the_global_mean_and_drops_cold_rows(fitted):
    split, train, _, uf, mf = fitted
    test = split.filter(~F.col("is_train")).select("user_id", "movie_id", "rating")
    pred = m.predict(test, uf, mf)
    scored = splits.scorable_test(split)
    assert pred.count() == scored.count()
    assert pred.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    rmse = m.error_metrics(pred).first().rmse
    base = {r.predictor: r.rmse for r in m.baseline_metrics(train, scored).collect()}
    assert rmse < base["global_mean"]
    train_rmse = m.error_metrics(m.predict(train, uf, mf)).first().rmse
    mean = train.agg(F.avg("rating")).first()[0]
    train_base = train.select(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert train_rmse < train_base


def test_refit_with_the_same_seed_gives_the_same_vectors(fitted):
    _, _, prepared, uf, _ = fitted
    _, uf2, _, _ = m.fit_prepared(prepared, m.AlsParams())
    a = {r.user_id: np.array(r.features) for r in uf.collect()}
    b = {r.user_id: np.array(r.features) for r in uf2.collect()}
    assert a.keys() == b.keys()
    assert max(np.max(np.abs(a[k] - b[k])) for k in a) < 1e-5


def test_factor_table_has_exactly_the_trained_ids(fitted):
    _, train, _, uf, mf = fitted
    table = m.factor_table(uf, mf)
    users = {r.id for r in table.filter("side = 'user'").collect()}
    movies = {r.id for r in table.filter("side = 'movie'").collect()}
    assert users == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert movies == {r.movie_id for r in train.select("movie_id").distinct().collect()}
    assert table.filter(F.size("features") != 20).count() == 0


def test_scorer_lists_equal_mllib_lists(spark, data_root, fitted):
    from marquee.operators import recommend as rec

    _, _, prepared, uf, mf = fitted
    items = common.items(spark, f"{data_root}/sf0.01")
    ours = {(r.user_id, r.movie_id): r.predicted_rating for r in rec.recommend_top_n(uf, mf, items).collect()}
    theirs = {(r.user_id, r.movie_id): r.predicted_rating for r in rec.mllib_top_n(FITTED_MODEL["als"], prepared, items).collect()}
    assert ours.keys() == theirs.keys()
    assert all(abs(ours[k] - theirs[k]) < 1e-4 for k in ours)


def test_implicit_user_vectors_solve_the_weighted_equations(spark):
    # made-up counts of views: every pair counts as wanted or not, seen pairs with more weight
    rng = np.random.default_rng(6)
    views = {(u, i): float(rng.integers(1, 6)) for u in range(30) for i in range(20) if rng.random() < 0.3}
    ratings = spark.createDataFrame([(u, i, r) for (u, i), r in views.items()], "user_id long, movie_id long, rating double")
    _, uf, mf, _ = m.fit_prepared(m.prepare_als_input(ratings), m.AlsParams(rank=4, max_iter=5, implicit=True))
    movies = {r.movie_id: np.array(r.features, np.float64) for r in mf.collect()}
    every = np.stack(list(movies.values()))
    for row in uf.collect():
        seen = [(movies[i], r) for (u, i), r in views.items() if u == row.user_id]
        left = every.T @ every + sum(r * np.outer(v, v) for v, r in seen) + 0.1 * len(seen) * np.eye(4)
        want = np.linalg.solve(left, sum((1 + r) * v for v, r in seen))
        assert np.allclose(row.features, want, atol=1e-3)


def test_blocks_follow_memory_so_that_shuffles_grow_with_the_input():
    assert [m.als_blocks(n) for n in (0, 5_000, 250_000, 30_000_000, 200_000_000)] == [1, 1, 5, 6, 6]
    assert m.als_blocks(10 ** 10) == 250
