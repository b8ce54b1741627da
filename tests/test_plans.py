"""Physical-plan shape of the main jobs: pruned scans, no Python in the SQL jobs, partial top-k."""

import pytest

from marquee.operators import cleaning
from marquee.plans import profiling, serving
from marquee.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [profiling.genre_stats, profiling.most_rated_movies, profiling.genre_stats_by_age_group,
                                 serving.similar_items_all, serving.serve_recommendations])
def test_no_python_in_dataframe_jobs(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    feed = cleaning.clean_ratings(read_table(spark, d, "movie_ratings"))
    text = plan(feed)
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:float,ts:timestamp>" in text
    assert "PushedFilters" in text
    stats_plan = plan(profiling.user_stats(spark, d))
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in stats_plan


def test_per_user_top_k_is_cut_before_the_shuffle(spark, data_root):
    text = plan(serving.standin_lists(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scoring_moves_blocks_not_block_pairs(spark):
    from marquee.operators.scoring import blocked_top_k, grid_cells

    many = spark.range(40_000).selectExpr("id", "array(1f, cast(id % 7 AS float)) AS features")
    cells = grid_cells(many, many, 400, 300, "float", "id", "id")
    # 10 runs of candidate blocks meet 7 parts of the query blocks, or what occupies all cores
    parts = max(7, -(-2 * spark.sparkContext.defaultParallelism // 10))
    assert cells.count() == 400 * 10 + 300 * parts

    vecs = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(50)], "id long, features array<float>")
    text = plan(blocked_top_k(vecs, vecs, 3, rank=2, query_block_rows=8, cand_block_rows=16))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "MapInArrow" in text or "PythonMapInArrow" in text
