"""Neighbours from the inverted-file index against the exact search."""

import numpy as np
import pytest

from marquee.operators import factor_index
from marquee.operators.factor_index import build_index, search
from marquee.operators.scoring import blocked_top_k
from marquee.plans import recommending


def rows(df):
    return sorted((r.qid, r["rank"], r.cid, round(r.score, 9)) for r in df.collect())


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors around a few directions, one of which holds a third of them, and an all-zero vector."""
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 8)) * 2
    near = np.where(rng.random(900) < 1 / 3, 0, rng.integers(0, 12, 900))
    values = middles[near] + rng.normal(size=(900, 8))
    values[5] = 0
    return spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(values)], "id long, features array<float>")


def test_all_lists_give_the_exact_answer_in_blocks_of_any_size(spark, vectors, monkeypatch):
    for name, size in (("QUERY_BLOCK_ROWS", 16), ("CANDIDATE_BLOCK_ROWS", 8), ("QUERY_PART", 2), ("CANDIDATE_RUN", 3)):
        monkeypatch.setattr(factor_index, name, size)
    found = search(build_index(vectors, 8, lists=6), vectors, 5, probes=6, exclude_self=True)
    assert rows(found) == rows(blocked_top_k(vectors, vectors, 5, rank=8, cosine=True, exclude_self=True))


def test_few_lists_find_most_neighbours(spark, vectors):
    index = build_index(vectors, 8)
    assert index.centres.count() == 30 and index.vectors.count() == 899
    exact = {r[:1] + r[2:3] for r in rows(blocked_top_k(vectors, vectors, 10, rank=8, cosine=True, exclude_self=True))}
    probes = factor_index.lists_needed(index, 10, 0.97)
    found = {r[:1] + r[2:3] for r in rows(search(index, vectors, 10, probes, exclude_self=True))}
    assert probes < 30 and len(found & exact) >= 0.95 * len(exact)


def test_tiny_and_empty_indexes(spark, vectors):
    pair = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 0.0])], "id long, features array<float>")
    assert rows(search(build_index(pair, 2), pair, 3, 2)) == [(1, 1, 1, 1.0), (1, 2, 2, -1.0), (2, 1, 2, 1.0), (2, 2, 1, -1.0)]
    assert search(build_index(pair.limit(0), 2), pair, 3, 2).count() == 0
    assert search(build_index(pair, 2), pair.limit(0), 3, 2).count() == 0


def test_indexed_neighbours_of_the_factor_model(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.movie_id, r.similar_movie_id) for r in recommending.similar_by_factors(spark, folder).collect()}
    found = {(r.movie_id, r.similar_movie_id) for r in recommending.similar_by_factor_index(spark, folder).collect()}
    assert len(found & exact) >= 0.95 * len(exact)
