"""User vectors, popular lists and list quality against plain numpy and Python."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee.operators import ranking
from marquee.operators.recommend import order_recs


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_popular_lists_skip_rated_movies(spark):
    rng = np.random.default_rng(5)
    popularity = {m: int(rng.integers(0, 6)) for m in range(-3, 40)}
    rated = [(1, m) for m in range(-3, 38)] + [(2, int(m)) for m in rng.choice(40, 12, replace=False)] + [(3, 777), (3, 777)]
    lists = ranking.popular_lists(table(spark, [(u,) for u in (1, 2, 3, 4, 4)], "user_id long"),
                                  table(spark, rated, "user_id long, movie_id long"),
                                  table(spark, list(popularity.items()), "movie_id long, num_ratings long"), 10)
    got = {}
    for r in sorted(lists.collect()):
        got.setdefault(r.user_id, []).append(r.movie_id)
    order = sorted(popularity, key=lambda m: (-popularity[m], m))
    assert got == {u: [m for m in order if (u, m) not in rated][:10] for u in (1, 2, 3, 4)} and len(got[1]) == 2


def test_list_quality_equals_plain_counts(spark):
    lists = {1: [5, 6, 7], 2: [6, 9], 3: [1, 2, 3]}
    relevant = {1: {5, 7, 8, 9}, 2: {4}, 4: {6, 5}}
    row = ranking.list_quality(
        table(spark, [(u, k + 1, m) for u, ms in lists.items() for k, m in enumerate(ms)], "user_id long, rank int, movie_id long"),
        table(spark, [(u, m) for u, ms in relevant.items() for m in ms], "user_id long, movie_id long"), 3).first()
    gain = (1 + 1 / math.log2(4)) / (1 + 1 / math.log2(3) + 1 / math.log2(4))
    assert row.users == 3 and row.movies_listed == 7
    assert (row.precision, row.recall, row.ndcg) == pytest.approx((2 / 3 / 3, 2 / 4 / 3, gain / 3))
    none = ranking.list_quality(table(spark, [], "user_id long, rank int, movie_id long"),
                                table(spark, [], "user_id long, movie_id long")).first()
    assert none.users == 0 and none.precision is None


def test_lists_are_written_in_order_of_user_score_and_movie(spark, scratch):
    # made-up scores with ties
    rows = [(u, mv, float((u * mv) % 3)) for u in (3, 1, 2) for mv in (7, 5, 9, 4)]
    lists = spark.createDataFrame(rows, "user_id long, movie_id long, predicted_rating double").repartition(5)
    order_recs(lists).write.parquet(f"{scratch}/lists")
    files = sorted(Path(f"{scratch}/lists").glob("part-*"))
    written = [tuple(r.values()) for f in files for r in pq.read_table(f).to_pylist()]
    assert written == sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
