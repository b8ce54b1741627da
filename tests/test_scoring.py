"""The blocked top-k scorer against a brute-force numpy computation."""

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.scoring import _contenders, _longest_first, blocked_top_k, grid_cells


def brute(q, c, k, cosine=False, exclude=(), exclude_self=False):
    out = {}
    cids = np.array(sorted(c))
    if cosine:
        c = {i: v / np.linalg.norm(v) for i, v in c.items() if np.linalg.norm(v) > 0}
        q = {i: v / np.linalg.norm(v) for i, v in q.items() if np.linalg.norm(v) > 0}
        cids = np.array(sorted(c))
    mat = np.stack([c[i] for i in cids])
    for qid, v in q.items():
        s = mat @ v
        if not cosine:
            s = s.astype(np.float32).astype(np.float64)
        keep = np.array([(qid, int(x)) not in exclude and not (exclude_self and qid == x) for x in cids])
        order = np.lexsort((cids[keep], -s[keep]))
        out[qid] = [int(x) for x in cids[keep][order][:k]]
    return out


def as_df(spark, vecs):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in vecs.items()], "id long, features array<float>")


def collect(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.qid, []).append((r.rank, r.cid))
    return {k: [c for _, c in sorted(v)] for k, v in got.items()}


def test_dot_top_k_with_ties_exclusions_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    # quarter-unit values make many exact ties, settled by the lower id
    q = {int(i): np.round(rng.normal(size=4) * 4) / 4 for i in range(1, 60)}
    c = {int(i) * 10: np.round(rng.normal(size=4) * 4) / 4 for i in range(1, 90)}
    q = {i: v.astype(np.float32).astype(np.float64) for i, v in q.items()}
    c = {i: v.astype(np.float32).astype(np.float64) for i, v in c.items()}
    exclude = {(qid, cid) for qid in q for cid in c if (qid + cid) % 7 == 0}
    ex_df = spark.createDataFrame(sorted(exclude) + [(999, 10)], "qid long, cid long")
    got = collect(blocked_top_k(as_df(spark, q), as_df(spark, c), 5, rank=4, exclude=ex_df,
                                query_block_rows=16, cand_block_rows=32))
    assert got == brute(q, c, 5, exclude=exclude)


def test_cosine_neighbours_skip_self_and_zero_vectors(spark):
    rng = np.random.default_rng(5)
    v = {int(i): rng.normal(size=6).astype(np.float32).astype(np.float64) for i in range(1, 40)}
    v[7] = np.zeros(6)
    got = collect(blocked_top_k(as_df(spark, v), as_df(spark, v), 10, rank=6, cosine=True, exclude_self=True,
                                query_block_rows=8, cand_block_rows=8))
    want = brute({i: x for i, x in v.items()}, v, 10, cosine=True, exclude_self=True)
    assert 7 not in got and all(7 not in lst for lst in got.values())
    assert got == want


def test_top_k_of_every_group(spark):
    rng = np.random.default_rng(9)
    q, c = ({i: rng.normal(size=4).astype(np.float32).astype(float) for i in range(n)} for n in (30, 90))
    group = {i: ["x", "y", None][i % 3] for i in c}
    named = spark.createDataFrame([(i, v.tolist(), group[i]) for i, v in c.items()], "id long, features array<float>, kind string")
    rows = blocked_top_k(as_df(spark, q), named, 4, rank=4, group="kind", query_block_rows=8, cand_block_rows=7).collect()
    for kind in ("x", "y", None):
        got = {i: [r.cid for r in sorted(rows, key=lambda r: r["rank"]) if r.qid == i and r.grp == kind] for i in q}
        assert got == brute(q, {i: v for i, v in c.items() if group[i] == kind}, 4)


def test_short_lists_when_few_candidates(spark):
    q = {1: np.ones(3)}
    c = {5: np.ones(3), 6: np.ones(3) * 2}
    got = collect(blocked_top_k(as_df(spark, q), as_df(spark, c), 10, rank=3))
    assert got == {1: [6, 5]}


def test_parallel_vectors_tie_at_a_cosine_of_one(spark):
    # made-up vectors that differ in length only
    vecs = as_df(spark, {i: np.array([0.1, 0.3, 0.7]) * (1 + i / 7) for i in range(1, 13)})
    got = blocked_top_k(vecs, vecs, 5, rank=3, exclude_self=True, cosine=True, cand_block_rows=3).collect()
    assert max(r.score for r in got) <= 1.0
    for query in range(1, 13):
        found = [r.cid for r in sorted(got, key=lambda r: r["rank"]) if r.qid == query]
        assert found == [i for i in range(1, 13) if i != query][:5]


def test_many_candidate_blocks_leave_k_rows_per_query(spark):
    rng = np.random.default_rng(3)
    q, c = ({i: rng.normal(size=4) for i in range(n)} for n in (9, 400))
    got = blocked_top_k(as_df(spark, q), as_df(spark, c), 6, rank=4, query_block_rows=4, cand_block_rows=5).collect()
    want = brute({i: v.astype(np.float32).astype(float) for i, v in q.items()},
                 {i: v.astype(np.float32).astype(float) for i, v in c.items()}, 6)
    assert {i: [r.cid for r in sorted(got, key=lambda r: r["rank"]) if r.qid == i] for i in q} == want


def test_only_candidates_of_high_value_are_kept_for_groups_with_a_penalty(spark):
    rng = np.random.default_rng(4)
    q, c = ({i: rng.normal(size=4).astype(np.float32).astype(float) for i in range(n)} for n in (20, 600))
    named = spark.createDataFrame([(i, v.tolist(), f"g{i % 12}") for i, v in c.items()], "id long, features array<float>, kind string")

    def best_values(rows):
        values = {i: sorted((-(r.score - 0.3 * (r.rank - 1)), r.cid) for r in rows if r.qid == i)[:5] for i in q}
        return {i: [cid for _, cid in v] for i, v in values.items()}

    def top(**options):
        return blocked_top_k(as_df(spark, q), named, 5, rank=4, group="kind", query_block_rows=8, cand_block_rows=50, **options)

    every, few = top().collect(), top(penalty=0.3).collect()
    assert best_values(few) == best_values(every)
    assert len(every) == 20 * 12 * 5 and len(few) <= 20 * 5 * 2


def test_every_cell_is_a_task_of_its_own(spark):
    vecs = spark.range(4_000).selectExpr("id", "array(1f, cast(id % 7 AS float)) AS features")
    cells = grid_cells(vecs, vecs, 40, 70, "float", "id", "id")
    placed = cells.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("cell").alias("n")).collect()
    assert len(placed) == cells.rdd.getNumPartitions() and {r.n for r in placed} == {1}


def test_vectors_of_very_different_lengths(spark):
    rng = np.random.default_rng(8)
    q, c = ({i: (rng.normal(size=5) * 10.0 ** rng.integers(-3, 3)).astype(np.float32).astype(float) for i in range(n)}
            for n in (40, 900))
    q[3], c[5] = np.zeros(5), np.zeros(5)
    c |= {900 + i: -np.abs(v) for i, v in c.items()}
    q[4] = np.abs(q[4])  # scores below zero with half of the candidates
    exclude = {(i, j) for i in q for j in c if (i * j) % 5 == 1}
    got = collect(blocked_top_k(as_df(spark, q), as_df(spark, c), 7, rank=5, query_block_rows=16, cand_block_rows=100,
                                exclude=spark.createDataFrame(sorted(exclude), "qid long, cid long")))
    assert got == brute(q, c, 7, exclude=exclude)


def test_only_candidates_long_enough_to_enter_a_list_are_compared():
    rng = np.random.default_rng(2)
    q, c = rng.normal(size=(30, 4)), rng.normal(size=(500, 4)) * rng.uniform(0.01, 1, size=(500, 1))
    ids, vectors = _longest_first(np.arange(500), c)
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    scores = q @ vectors.T
    least = np.sort(scores, axis=1)[:, -3]
    rows, cols = _contenders(q, vectors, none, least, 3)
    assert set(zip(*np.nonzero(scores >= least[:, None]))) <= set(zip(rows, cols))
    assert len(rows) < 30 * 5
    # no query can reach a score above the product of the lengths
    assert len(_contenders(q, vectors, none, np.full(30, 100.0), 3)[0]) == 0
