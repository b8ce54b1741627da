"""Lists for every viewer, list quality and the monthly backtest against plain numpy over the same model."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import model as m
from marquee.operators import split as splits
from marquee.plans import common, modeling, recommending


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def known(spark, folder):
    uf, mf = modeling.trained_factors(spark, folder)
    return {"users": {r.user_id: np.array(r.features, np.float64) for r in uf.collect()},
            "movies": {r.movie_id: np.array(r.features, np.float64) for r in mf.collect()},
            "catalogue": {r.movie_id: r for r in common.items(spark, folder).collect()},
            "ratings": {(r.user_id, r.movie_id): r.rating for r in common.clean_ratings(spark, folder).collect()}}


def best(scores, n=10):
    return sorted(scores, key=lambda m: (-scores[m], m))[:n]


def test_every_viewer_gets_a_list(spark, folder, known):
    rated, counts = defaultdict(dict), defaultdict(int)
    for (u, movie), r in known["ratings"].items():
        rated[u][movie] = r
        counts[movie] += 1
    lists = defaultdict(list)
    for r in recommending.lists_for_every_viewer(spark, folder).orderBy("user_id", "rank").collect():
        lists[r.user_id].append(r)
    viewers = {r.user_id for r in common.profiles(spark, folder).collect()}
    assert set(lists) == viewers | set(rated) and {r[0].source for r in lists.values()} == {"factors", "popular"}
    for user, rows in lists.items():
        own = {movie: r for movie, r in rated[user].items() if movie in known["movies"]}
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len({r.source for r in rows}) == 1
        free = [movie for movie in known["catalogue"] if movie not in rated[user]]
        if own:
            v = np.array([known["movies"][movie] for movie in own])
            vector = np.linalg.solve(v.T @ v + 0.1 * len(own) * np.eye(v.shape[1]), v.T @ np.array(list(own.values())))
            scores = {movie: known["movies"][movie] @ vector for movie in free if movie in known["movies"]}
            assert rows[0].source == "factors" and len(rows) == min(10, len(scores))
            # vectors are stored as floats, so movies of nearly equal score may change places
            assert [r.predicted_rating for r in rows] == pytest.approx([scores[x] for x in best(scores)], abs=1e-3)
            assert all(abs(scores[r.movie_id] - r.predicted_rating) < 1e-3 for r in rows)
        else:
            assert rows[0].source == "popular" and {r.predicted_rating for r in rows} == {None}
            assert [r.movie_id for r in rows] == best({movie: counts[movie] for movie in free if counts[movie]})
        assert all((r.title, r.primary_genre) == known["catalogue"][r.movie_id][1:5:3] for r in rows)


def test_varied_lists_equal_a_greedy_loop(spark, folder, known):
    lists = defaultdict(list)
    for r in recommending.varied_lists(spark, folder).orderBy("user_id", "rank").collect():
        lists[r.user_id].append(r.movie_id)
    genre = {x: r.primary_genre for x, r in known["catalogue"].items()}
    assert set(lists) == set(known["users"])
    for user, vector in known["users"].items():
        left = {x: float(np.float32(v @ vector)) for x, v in known["movies"].items()
                if x in genre and (user, x) not in known["ratings"]}
        taken, used = [], defaultdict(int)
        while left and len(taken) < 10:
            pick = min(left, key=lambda x: (-(left[x] - 0.1 * used[genre[x]]), x))
            taken.append(pick)
            used[genre[pick]] += 1
            del left[pick]
        assert lists[user] == taken


def test_ranking_metrics_equal_plain_counts(spark, folder, known):
    train, liked, counts = defaultdict(set), defaultdict(set), defaultdict(int)
    candidates = [x for x in known["movies"] if x in known["catalogue"]]
    for r in common.hash_split(spark, folder).collect():
        if r.is_train:
            train[r.user_id].add(r.movie_id)
            counts[r.movie_id] += 1
        elif r.rating >= 4 and r.user_id in known["users"] and r.movie_id in candidates:
            liked[r.user_id].add(r.movie_id)
    row = modeling.ranking_metrics(spark, folder).first()
    assert row.users == len(liked) > 0
    score = {"": lambda u, x: float(np.float32(known["users"][u] @ known["movies"][x])), "popular_": lambda u, x: counts[x]}
    for prefix, value in score.items():
        figures, listed = [], set()
        for u, wanted in liked.items():
            top = best({x: value(u, x) for x in candidates if x not in train[u]})
            gains = [1 / math.log2(k + 2) for k, x in enumerate(top) if x in wanted]
            ideal = sum(1 / math.log2(k + 2) for k in range(min(10, len(wanted))))
            figures.append((len(gains) / 10, len(gains) / len(wanted), sum(gains) / ideal))
            listed.update(top)
        got = [row[prefix + name] for name in ("precision", "recall", "ndcg")]
        assert got == pytest.approx(np.mean(figures, axis=0).tolist()) and row[f"{prefix}movies_listed"] == len(listed)


def test_backtest_by_month(spark, folder, known):
    rows = {r.month: r for r in modeling.backtest_by_month(spark, folder).collect()}
    dated = [(r.user_id, r.movie_id, r.rating, r.ts and r.ts.date().replace(day=1))
             for r in common.clean_ratings(spark, folder).collect()]
    months = sorted({d for *_, d in dated if d})[-6:]
    past = [r for r in dated if r[3] not in months]
    users, movies, mean = {r[0] for r in past}, {r[1] for r in past}, np.mean([r[2] for r in past])
    assert sorted(rows) == months
    for month in months:
        own = [r for r in dated if r[3] == month]
        scored = [r for r in own if r[0] in users and r[1] in movies]
        row = rows[month]
        assert (row.ratings, row.scored, row.cold) == (len(own), len(scored), len(own) - len(scored))
        if scored:
            assert row.mean_rmse == pytest.approx(np.sqrt(np.mean([(mean - r[2]) ** 2 for r in scored])))
            assert 0 < row.mae <= row.rmse < 3
        else:
            assert row.rmse is row.mae is row.mean_rmse is None


def test_months_without_scorable_ratings(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 1L, 4D, timestamp'2020-01-31 23:30:00'), (1L, 2L, 2D, null),
                        (2L, 1L, 5D, timestamp'2020-02-01 00:00:00') AS t(user_id, movie_id, rating, ts)""")
    split = splits.split_latest_months(rows, 1)
    assert {(r.user_id, r.movie_id, str(r.test_month)) for r in split.collect()} == {
        (1, 1, "None"), (1, 2, "None"), (2, 1, "2020-02-01")}
    factors = [spark.createDataFrame([(1, [1.0])], f"{key} long, features array<float>") for key in ("user_id", "movie_id")]
    row = m.errors_by_group(split.filter("test_month IS NOT NULL"), *factors, spark.range(1).select(
        F.lit(3.0).alias("mean_rating")), "test_month").first()
    assert tuple(row)[1:] == (1, 0, 1, None, None, None)
