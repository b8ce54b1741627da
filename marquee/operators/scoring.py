"""Exact blocked top-k scoring of one set of factor vectors against another.

Scoring every query vector against every candidate vector is inherent to an
exact top-k; it is done the way MLlib's blocked recommender does it, with a
few additions the recommendation jobs need:

1. each side is hashed into blocks of bounded size, one row per block;
2. the blocks form a coarse grid: every cell takes a part of the query blocks and
   a run of the candidate blocks, so a vector moves once per row or column of
   cells, not once per pair of blocks;
3. pairs to exclude (for instance movies a user already rated) go to the one
   cell that scores them, just ahead of their candidate block;
4. every cell is a task of its own. An Arrow kernel holds the query blocks of its
   cell, multiplies each candidate block that streams in with numpy in single
   precision, leaving out candidates too short to reach a query's list, scores
   exactly what can still enter a list, and keeps, per query row, the k best
   candidates (ties to the lower candidate id);
5. the lists of the cells are merged with a per-query top-k, whose partial
   ``WindowGroupLimit`` runs before the shuffle.

Block and cell sizes are bounded however large the inputs grow.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.topk import top_per_group

# The Arrow kernel runs in executor Python workers, which need not have this
# package installed: ship this module's code with the task instead of an import by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BLOCK_ROWS = 2048
CANDIDATE_BLOCK_ROWS = 4096


# Query blocks that one cell of the grid holds at most, and candidate blocks that stream past them.
QUERY_PART = 64
CANDIDATE_RUN = 32

# Query blocks that a cell holds at most if it keeps a list for every group.
GROUPED_QUERY_PART = 32
# Queries scored at a time, so that their scores stay in the processor's cache.
TILE_ROWS = 128
# Candidates whose scores tell a first lower limit for a query without a full list.
FIRST_LOOK = 512

CELL_COLUMNS = ("cell", "phase", "blk", "step", "q_blk", "grp", "ids", "vec", "other")


def pack_blocks(vectors: DataFrame, id_col: str, blocks: int | Column, element: str, group: Column) -> DataFrame:
    """The vectors of every group hashed into ``blocks`` blocks, one row each: (blk, grp, ids, vec)."""
    keyed = vectors.select(F.col(id_col).alias("id"), F.col("features").cast(f"array<{element}>").alias("f"), group.alias("grp"),
                           F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("blk"))
    grouped = (keyed.groupBy("blk", "grp")
               .agg(F.collect_list(F.struct("id", "f")).alias("rows")))
    return grouped.select("blk", "grp", F.transform("rows", lambda r: r["id"]).alias("ids"),
                          F.flatten(F.transform("rows", lambda r: r["f"])).alias("vec"))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Unit-length vectors; all-zero vectors are dropped (they have no direction)."""
    f = F.col("features").cast("array<double>")
    norm = F.sqrt(F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x * x))
    return (vectors.withColumn("_norm", norm).filter(F.col("_norm") > 0)
            .withColumn("features", F.transform(f, lambda x: x / F.col("_norm")))
            .drop("_norm"))


def _positions(ids: np.ndarray, wanted: np.ndarray):
    """Positions of ``wanted`` in ``ids`` and whether each was found."""
    order = np.argsort(ids)
    at = np.clip(np.searchsorted(ids[order], wanted), 0, len(ids) - 1)
    pos = order[at]
    return pos, ids[pos] == wanted


def _barred(qids: np.ndarray, cids: np.ndarray, pairs, exclude_self: bool):
    """Positions (query, candidate) of the pairs that may not be returned, by query."""
    qs, cs = pairs if pairs is not None else (np.empty(0, np.int64),) * 2
    if exclude_self:
        qs, cs = np.append(qs, qids), np.append(cs, qids)
    (q, q_known), (c, c_known) = _positions(qids, qs), _positions(cids, cs)
    q, c = q[q_known & c_known], c[q_known & c_known]
    order = np.argsort(q)
    return q[order], c[order]


def _longest_first(ids: np.ndarray, vectors: np.ndarray):
    """Candidates by falling length of their vectors, as :func:`_contenders` takes them."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    return ids[order], vectors[order]


def _contenders(qv: np.ndarray, cv: np.ndarray, barred, least: np.ndarray, k: int):
    """Positions of all pairs that can be among the k best of their query, and of few others.

    ``least`` is the score that the query's k-th best has so far. No score exceeds the
    product of both lengths, so a query is compared only with the candidates, longest
    first, that are long enough to reach it. Scores are compared in single precision
    here, with room for its rounding, which takes a fraction of the time.
    """
    q_len, c_len = np.linalg.norm(qv, axis=1), np.linalg.norm(cv, axis=1)
    slack = (qv.shape[1] + 4) * 2.0 ** -22 * q_len * c_len.max()
    bound = least - slack
    needed = np.divide(bound, q_len, out=np.where(bound > 0, np.inf, -np.inf), where=q_len > 0)
    reach = np.searchsorted(-c_len, -needed, side="right")
    order = np.argsort(-reach, kind="stable")
    place = np.argsort(order)[barred[0]]
    by_place = np.argsort(place)
    barred_row, barred_col = place[by_place], barred[1][by_place]
    # filled up to whole groups of eight, which are looked through at once
    q32, c32 = qv[order].astype(np.float32), np.pad(cv.astype(np.float32), ((0, -len(cv) % 8), (0, 0)))
    rows, cols = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, np.count_nonzero(reach), TILE_ROWS):
        tile = order[start:start + TILE_ROWS]
        width = -(-reach[tile[0]] // 8) * 8
        s = q32[start:start + TILE_ROWS] @ c32[:width].T
        s[:, len(cv):] = -np.inf
        first, last = np.searchsorted(barred_row, (start, start + TILE_ROWS))
        inside = slice(first, last)
        near_by = barred_col[inside] < width
        s[barred_row[inside][near_by] - start, barred_col[inside][near_by]] = -np.inf
        floor = bound[tile]
        if len(cv) > k and np.isneginf(floor).any():
            # the k-th best of the longest candidates: the k-th best of all is no lower
            head = s[:, :max(FIRST_LOOK, 8 * k)]
            at = head.shape[1] - k
            floor = np.maximum(floor, np.partition(head, at, axis=1)[:, at] - 2 * slack[tile])
        near = s >= floor.astype(np.float32)[:, None]
        eights = np.flatnonzero(near.view(np.uint64))
        group, spot = np.nonzero(near.reshape(-1, 8)[eights])
        found = eights[group] * 8 + spot
        found = found[np.isfinite(s.ravel()[found])]
        rows.append(tile[found // width])
        cols.append(found % width)
    return np.concatenate(rows), np.concatenate(cols)


def _enter(best, rows: np.ndarray, cids: np.ndarray, scores: np.ndarray) -> None:
    """Enter candidates into the lists (ids, scores) of the queries at ``rows``, ties to the lower id."""
    ids, tops = best
    k, last = ids.shape[1], tops[rows, -1]
    better = (scores > last) | ((scores == last) & (cids < ids[rows, -1]))
    rows, cids, scores = rows[better], cids[better], scores[better]
    changed = np.unique(rows)
    rows = np.append(np.repeat(changed, k), rows)
    cids, scores = np.append(ids[changed], cids), np.append(tops[changed], scores)
    order = np.lexsort((cids, -scores, rows))
    rows = rows[order]
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    ids[changed], tops[changed] = cids[order].reshape(-1, k), scores[order].reshape(-1, k)


def _kth_value(lists: list, k: int, penalty: float) -> np.ndarray:
    """Per query, the k-th highest value over the lists of all groups; see :func:`blocked_top_k`."""
    values = np.hstack([tops - penalty * np.arange(k) for _, tops in lists])
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def _kernel(k: int, rank: int, score_type: str, exclude_self: bool, penalty: float | None = None):
    out_schema = pa.schema([("qid", pa.int64()), ("cid", pa.int64()), ("score", pa.float64()), ("grp", pa.string())])

    def numbers(batch, column, row):
        return batch.column(column)[row].values.to_numpy(zero_copy_only=False)

    def scores(qv, cv):
        s = np.einsum("ij,ij->i", qv, cv)
        if score_type == "float":
            # dot products are accumulated in double and ranked as the floats they are returned as
            return s.astype(np.float32).astype(np.float64)
        # parallel vectors differ in the last bits only; they have to tie
        return np.clip(np.round(s, 12), -1.0, 1.0)

    def lists(queries, held):
        for q, groups in held.items():
            least = -np.inf if penalty is None else _kth_value(list(groups.values()), k, penalty)[:, None]
            for group, (ids, tops) in groups.items():
                rows, places = np.nonzero(np.isfinite(tops) & (tops - (penalty or 0.0) * np.arange(k) >= least))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[q][0][rows]), pa.array(ids[rows, places]), pa.array(tops[rows, places]),
                     pa.array([group] * len(rows), pa.string())], schema=out_schema)

    def run(batches):
        cell, queries, held, floors, skipped, skipped_in = None, {}, {}, {}, {}, None
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in CELL_COLUMNS[:6]))
            for i, (row_cell, phase, block, step, q_block, group) in enumerate(places):
                if row_cell != cell:
                    yield from lists(queries, held)
                    cell, queries, held, floors, skipped_in = row_cell, {}, {}, {}, None
                ids = numbers(batch, "ids", i).astype(np.int64)
                if phase == 0:
                    queries[q_block] = ids, numbers(batch, "vec", i).astype(np.float64).reshape(len(ids), rank)
                    continue
                if block != skipped_in:
                    skipped, skipped_in = {}, block
                    if penalty is not None:
                        floors = {q: _kth_value(list(groups.values()), k, penalty) for q, groups in held.items()}
                if step == 0:
                    skipped[q_block] = ids, numbers(batch, "other", i).astype(np.int64)
                    continue
                ids, vectors = _longest_first(ids, numbers(batch, "vec", i).astype(np.float64).reshape(len(ids), rank))
                for q, (qids, qv) in queries.items():
                    best = held.setdefault(q, {}).setdefault(
                        group, (np.full((len(qids), k), np.iinfo(np.int64).max), np.full((len(qids), k), -np.inf)))
                    least = np.maximum(best[1][:, -1], floors.get(q, -np.inf))
                    rows, cols = _contenders(qv, vectors, _barred(qids, ids, skipped.get(q), exclude_self), least, k)
                    _enter(best, rows, ids[cols], scores(qv[rows], vectors[cols]))
        yield from lists(queries, held)

    return run


def grid_cells(queries: DataFrame, candidates: DataFrame, query_blocks: int, cand_blocks: int, element: str,
               query_id: str, cand_id: str, exclude: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """The blocks of both sides, and the excluded pairs, sent to the cells that need them."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    runs = math.ceil(cand_blocks / CANDIDATE_RUN)
    # a list per group and query takes more memory, so cells are smaller then; small inputs still occupy all cores
    parts = math.ceil(query_blocks / (GROUPED_QUERY_PART if group else QUERY_PART))
    parts = min(query_blocks, max(parts, math.ceil(2 * cores / runs)))

    def cell(part: Column, run: Column) -> Column:
        return (part * runs + run).cast("long").alias("cell")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    numbers, none = "array<long>", F.lit(None)
    q = pack_blocks(queries, query_id, query_blocks, element, none.cast("string")).withColumn("run", everywhere(runs)).select(
        cell(F.col("blk") % parts, F.col("run")), F.lit(0).alias("phase"), F.col("blk"), F.lit(1).alias("step"),
        F.col("blk").alias("q_blk"), "grp", "ids", "vec", none.cast(numbers).alias("other"))
    c = pack_blocks(candidates, cand_id, cand_blocks, element, F.col(group) if group else none.cast("string")).withColumn(
        "part", everywhere(parts)).select(
        cell(F.col("part"), F.col("blk") % runs), F.lit(1).alias("phase"), F.col("blk"), F.lit(1).alias("step"),
        none.cast("long").alias("q_blk"), "grp", "ids", "vec", none.cast(numbers).alias("other"))
    cells = q.union(c)
    if exclude is not None:
        q_blk, c_blk = (F.pmod(F.xxhash64(x), F.lit(n)) for x, n in (("qid", query_blocks), ("cid", cand_blocks)))
        pairs = exclude.groupBy(q_blk.alias("q_blk"), c_blk.alias("blk")).agg(F.collect_list(F.struct("qid", "cid")).alias("x"))
        cells = cells.union(pairs.select(
            cell(F.col("q_blk") % parts, F.col("blk") % runs), F.lit(1), "blk", F.lit(0), "q_blk", none.cast("string"),
            F.transform("x", lambda p: p["qid"]), none.cast(f"array<{element}>"), F.transform("x", lambda p: p["cid"])))
    return cells.repartitionById(parts * runs, F.col("cell").cast("int")).sortWithinPartitions("cell", "phase", "blk", "step")


def best_in_cells(cells: DataFrame, k: int, rank: int, element: str, exclude_self: bool, groups: list[str] = [],
                  penalty: float | None = None) -> DataFrame:
    """Score the query and candidate blocks that meet in each cell and merge the ``k`` best per query."""
    scored = cells.mapInArrow(_kernel(k, rank, element, exclude_self, penalty), "qid long, cid long, score double, grp string")
    return top_per_group(scored.select("qid", "cid", "score", *groups), ["qid", *groups], [F.desc("score"), F.asc("cid")], k)


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int, *, rank: int,
                  query_id: str = "id", cand_id: str = "id", exclude: DataFrame | None = None,
                  exclude_self: bool = False, cosine: bool = False, group: str | None = None, penalty: float | None = None,
                  query_block_rows: int = QUERY_BLOCK_ROWS, cand_block_rows: int = CANDIDATE_BLOCK_ROWS) -> DataFrame:
    """Top ``k`` candidates per query vector, as (qid, cid, score, rank).

    ``queries`` and ``candidates`` have an id column and ``features``
    (array of ``rank`` floats). Scores are dot products rounded to float, or
    cosine similarities in double when ``cosine``. ``exclude`` holds
    (qid, cid) pairs that may not be returned; ``exclude_self`` drops
    qid == cid. Ties go to the lower candidate id. With ``group``, a text column
    of the candidates, there are ``k`` for each of its values, returned as ``grp``.
    With ``penalty`` too, a candidate's value is its score less ``penalty`` for each
    better one of its group. Then only candidates that can be among the query's ``k``
    highest values are sure to be returned: about ``k`` in all, not ``k`` per group.
    """
    if cosine:
        queries, candidates = unit_vectors(queries), unit_vectors(candidates)
    nq = queries.count()
    nc = candidates.count()
    if nq == 0 or nc == 0:
        schema = "qid long, cid long, score double, " + ("grp string, " if group else "") + "rank int"
        return queries.sparkSession.createDataFrame([], schema)
    qb = max(1, math.ceil(nq / query_block_rows))
    cb = max(1, math.ceil(nc / cand_block_rows))
    cells = grid_cells(queries, candidates, qb, cb, "double" if cosine else "float", query_id, cand_id, exclude, group)
    return best_in_cells(cells, k, rank, "double" if cosine else "float", exclude_self, ["grp"] if group else [], penalty)
