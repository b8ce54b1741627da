"""Operators on small hand-built rows, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import catalog as cat
from marquee.operators import cleaning
from marquee.operators import demographics as demo
from marquee.operators import model as m
from marquee.operators import numbering
from marquee.operators import recommend as rec
from marquee.operators import similarity as sim
from marquee.operators import split as splits
from marquee.operators import stats
from marquee.sources.schemas import GENRE_FLAG_COLUMNS, MOVIE_CATALOG, MOVIE_RATINGS, VIEWERS

T0 = dt.datetime(2020, 1, 1)


def ratings(spark, rows):
    return spark.createDataFrame(rows, MOVIE_RATINGS)


def test_clean_ratings_rules(spark):
    # made-up feed rows for the test, including deliberately invalid ratings
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        (1, 10, 3.0, t1, t1), (1, 10, 4.0, t2, t2), (1, 10, 4.0, t2, t2),  # newer wins, re-delivery once
        (1, 11, 2.0, t1, t1), (1, 11, 5.0, t1, t2),  # tie on ts: higher rating
        (1, 12, 5.0, None, t1), (1, 12, 1.0, t1, t2),  # null ts is oldest
        (1, 13, 4.0, None, t1), (1, 13, 2.0, None, t2),  # only null ts: highest, ts null
        (2, 10, float("nan"), t2, t2), (2, 10, 6.0, t2, t2), (2, 10, 2.5, t2, t2), (2, 10, None, t2, t2),
        (2, 10, 1.0, t1, t1),  # invalid newer rows never win
        (3, 10, 4.0, t1, t2 + dt.timedelta(days=30)), (3, 10, 2.0, t2, t2),  # arrival time never decides
    ]
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in cleaning.clean_ratings(ratings(spark, rows)).collect()}
    assert got == {(1, 10): (4.0, t2), (1, 11): (5.0, t1), (1, 12): (1.0, t1), (1, 13): (4.0, None),
                   (2, 10): (1.0, t1), (3, 10): (2.0, t2)}


def test_quarantine_reasons_and_multiset(spark):
    rows = [(1, 1, None, T0, T0), (1, 1, None, T0, T0), (1, 2, float("nan"), T0, T0), (1, 3, 0.0, T0, T0),
            (1, 4, 6.0, T0, T0), (1, 5, -1.0, T0, T0), (1, 6, 4.5, T0, T0), (1, 7, 5.0, None, T0)]
    feed = ratings(spark, rows)
    q = [(r.movie_id, r.reason) for r in cleaning.quarantine_ratings(feed).collect()]
    assert sorted(q) == [(1, "null_rating"), (1, "null_rating"), (2, "nan_rating"), (3, "out_of_range"),
                         (4, "out_of_range"), (5, "out_of_range"), (6, "not_whole")]
    assert cleaning.valid_ratings(feed).count() + len(q) == feed.count()


def test_profile_merge_is_order_free_and_idempotent(spark):
    # made-up profiles for the test
    a = (7, 30, "M", "engineer", "02139", T0)
    b = (7, 31, " m", "Teacher", "", T0 + dt.timedelta(days=2))
    c = (8, None, "F", "writer", None, T0)
    one = cleaning.current_profiles(spark.createDataFrame([a, b, c], VIEWERS)).collect()
    twice = cleaning.current_profiles(spark.createDataFrame([b, c, a, b, a], VIEWERS)).collect()
    assert sorted(one) == sorted(twice)
    assert {r.user_id: r.age for r in one} == {7: 31, 8: None}
    assert [r.zip for r in one if r.user_id == 7] == [""]


def test_profile_rules_match_exactly(spark):
    # made-up profiles for the test, some deliberately malformed
    profiles = spark.createDataFrame([
        (1, 30, "M", "engineer", "02139", T0), (2, 0, " M", "Engineer", "", T0), (3, None, "m", "writer", None, T0),
        (4, 101, "F", None, "1", T0)], VIEWERS)
    occ = spark.createDataFrame([("engineer",), ("writer",)], "occupation string")
    got = sorted(tuple(r) for r in cleaning.profile_violations(profiles, occ).collect())
    assert got == [(2, "bad_age"), (2, "bad_gender"), (2, "bad_occupation"), (2, "no_zip"),
                   (3, "bad_age"), (3, "bad_gender"), (3, "no_zip"), (4, "bad_age"), (4, "bad_occupation")]


def catalog_rows(spark, entries):
    rows = []
    for movie_id, title, date, flags in entries:
        row = {c: 0 for c in ["unknown"] + GENRE_FLAG_COLUMNS}
        row.update(flags)
        rows.append((movie_id, title, date, None, None, row["unknown"], *[row[c] for c in GENRE_FLAG_COLUMNS]))
    return spark.createDataFrame(rows, MOVIE_CATALOG)


def genre_names(spark):
    names = ["unknown", "Action", "Adventure", "Animation", "Childrens", "Comedy", "Crime", "Documentary", "Drama",
             "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western"]
    flags = ["unknown"] + GENRE_FLAG_COLUMNS
    return spark.createDataFrame(list(zip(range(19), names, flags)), "genre_id int, genre string, flag_column string")


def test_item_catalog_decoding(spark):
    catalog = catalog_rows(spark, [
        (1, "Café Nights (1995)", "01-Jan-1995", {"sci_fi": 1, "action": 1}),
        (2, "  Harbor, The (1990) ", "2003-05-17", {"unknown": 1}),
        (3, None, "n/a", {}),
        (4, "Plain", None, {"western": 1, "film_noir": 1}),
    ])
    got = {r.movie_id: r for r in cat.item_catalog(catalog, genre_names(spark)).collect()}
    assert got[1].genres == ["Action", "Sci-Fi"] and got[1].primary_genre == "Action" and got[1].year == "1995"
    assert got[1].title == "Café Nights (1995)"
    assert got[2].genres == ["Unknown"] and got[2].year == "2003" and got[2].title == "  Harbor, The (1990) "
    assert got[3].title is None and got[3].year == "Unknown" and got[3].genres_text == "Unknown"
    assert got[4].genres_text == "Film-Noir|Western" and got[4].year == "Unknown"


def test_title_lookups(spark):
    catalog = catalog_rows(spark, [(5, "Twin", None, {}), (3, "Twin", None, {}), (4, "twin", None, {}),
                                   (6, None, None, {})])
    req = spark.createDataFrame([(1, "Twin"), (2, "twin "), (3, None)], "request_id long, title string")
    got = {r.request_id: (r.movie_id, r.matches) for r in cat.resolve_titles(req, catalog).collect()}
    assert got == {1: (3, 2), 2: (None, 0), 3: (None, 0)}
    dup = cat.duplicate_titles(catalog).collect()
    assert [(r.title, r.num_entries, r.movie_ids, r.first_movie_id) for r in dup] == [("Twin", 2, [3, 5], 3)]


def test_numbering_across_buckets(spark):
    values = spark.createDataFrame([(f"t{i:05d}",) for i in range(997)], "title string")
    got = numbering.numbered(values, "title", "pos", rows_per_bucket=50).collect()
    assert sorted((r.pos, r.title) for r in got) == [(i + 1, f"t{i:05d}") for i in range(997)]


def test_dense_index_extends_without_renumbering(spark):
    first = spark.createDataFrame([(i,) for i in [50, 7, 7, 9_000_000_000]], "id long")
    idx = m.dense_index(first, "id")
    got = {r.id: r.idx for r in idx.collect()}
    assert sorted(got.values()) == [0, 1, 2]
    more = spark.createDataFrame([(i,) for i in [7, 11, 12, 50]], "id long")
    new = {r.id: r.idx for r in m.dense_index(more, "id", idx).collect()}
    assert set(new) == {11, 12} and sorted(new.values()) == [3, 4]


def test_dataset_summary_density(spark):
    clean = spark.createDataFrame([(1, i, 4.0) for i in range(6)], "user_id long, movie_id long, rating double")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    items = spark.createDataFrame([(i,) for i in range(4)], "movie_id long")
    row = stats.dataset_summary(clean, users, items).collect()[0]
    assert (row.num_ratings, row.num_users, row.num_movies, row.density) == (6, 3, 4, 50.0)
    empty = spark.createDataFrame([], "movie_id long")
    assert stats.dataset_summary(clean, users, empty).collect()[0].density is None


def test_rating_summary_mode_tie_goes_low(spark):
    dist = spark.createDataFrame([(1.0, 2), (4.0, 2), (5.0, 1)], "rating double, count long")
    row = stats.rating_summary(dist).collect()[0]
    assert (row.total, row.mean_rating, row.mode_rating) == (5, 3.0, 1.0)


def test_item_stats_single_rating_has_no_std(spark):
    clean = spark.createDataFrame([(1, 1, 4.0), (2, 1, 2.0), (3, 2, 5.0)], "user_id long, movie_id long, rating double")
    got = {r.movie_id: r for r in stats.item_stats(clean).collect()}
    assert got[2].std_rating is None and got[2].num_ratings == 1
    assert math.isclose(got[1].std_rating, math.sqrt(2.0)) and got[1].avg_rating == 3.0


def test_activity_summary_and_histogram(spark):
    us = spark.createDataFrame([(i, n) for i, n in enumerate([1, 2, 4, 9])], "user_id long, num_ratings long")
    row = stats.activity_summary(us).collect()[0]
    assert (row.min_ratings, row.max_ratings, row.mean_ratings, row.median_ratings) == (1, 9, 4.0, 3.0)
    vals = spark.createDataFrame([(0,), (5,), (10,)], "num_ratings long")
    h = stats.histogram(vals, "num_ratings", 2, "users").orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.users) for r in h] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    same = spark.createDataFrame([(7,), (7,)], "num_ratings long")
    h = stats.histogram(same, "num_ratings", 40, "users").orderBy("bin").collect()
    assert len(h) == 40 and h[20].users == 2 and h[20].lower == 7.0 and sum(r.users for r in h) == 2


def test_age_groups_are_right_closed(spark):
    prof = spark.createDataFrame([(i, a) for i, a in enumerate([0, 18, 25, 55, 100, 101, None])], "user_id long, age int")
    got = [(r.bucket, r.age_group, r.users) for r in demo.age_groups(prof).orderBy("bucket").collect()]
    assert got == [(1, "<18", 1), (2, "18-24", 1), (3, "25-34", 0), (4, "35-44", 0), (5, "45-54", 1), (6, "55+", 1)]


def test_display_functions(spark):
    df = spark.createDataFrame([(5.7, "A title that is longer than twenty"), (4.5, "Short"), (3.5, None),
                                (-2.0, "x" * 20)], "score double, title string")
    shown = C.display_score(F.col("score"))
    rows = df.select(shown.alias("d"), C.stars(C.star_count(shown)).alias("s"), C.short_title(F.col("title")).alias("t")).collect()
    assert [r.d for r in rows] == [5.0, 4.5, 3.5, -2.0]
    assert [r.s for r in rows] == ["★★★★★", "★★★★☆", "★★★★☆", "☆☆☆☆☆"]
    assert [r.t for r in rows] == ["A title that is long...", "Short", None, "x" * 20]
    pct = spark.range(1).select(C.similarity_pct(F.lit(29), F.lit(100)).alias("p")).collect()[0].p
    assert pct == 28
    g = spark.createDataFrame([("M",), ("F",), ("m",), (None,)], "g string").select(C.gender_label(F.col("g"))).collect()
    assert [r[0] for r in g] == ["Male", "Female", "m", None]
    t = spark.createDataFrame([("self-employed",), (" retired  nurse",)], "o string").select(C.title_case(F.col("o"))).collect()
    assert [r[0] for r in t] == ["Self-employed", " Retired  Nurse"]


def test_error_metrics_formulas(spark):
    pred = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "rating double, prediction double")
    row = m.error_metrics(pred).collect()[0]
    assert math.isclose(row.rmse, math.sqrt(2 / 3)) and math.isclose(row.mae, 2 / 3) and math.isclose(row.r2, 0.75)


def test_stratified_split_keeps_every_user_in_train(spark):
    rows = [(1, i, 4.0) for i in range(1000)] + [(2, 5, 3.0)] + [(3, i, 2.0) for i in range(5)]
    clean = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    split = splits.stratified_split(clean, bucket_bits=4)
    per_user = {r.user_id: (r.n, r.train) for r in split.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_train").cast("int")).alias("train")).collect()}
    assert per_user == {1: (1000, 800), 2: (1, 1), 3: (5, 4)}
    # the train rows of user 1 are exactly the 800 smallest (hash, movie_id)
    h = clean.filter("user_id = 1").select("movie_id", C.pair_hash(42, F.col("user_id"), F.col("movie_id")).alias("h"))
    first = {r.movie_id for r in h.orderBy("h", "movie_id").limit(800).collect()}
    assert first == {r.movie_id for r in split.filter("user_id = 1 AND is_train").collect()}


def test_random_split_is_a_partition_of_the_input(spark):
    clean = spark.createDataFrame([(u, i, 3.0) for u in range(20) for i in range(50)], "user_id long, movie_id long, rating double")
    split = splits.random_split(clean).collect()
    assert len(split) == 1000 and len({(r.user_id, r.movie_id) for r in split}) == 1000
    share = sum(r.is_train for r in split) / 1000
    assert abs(share - 0.8) <= 4 / math.sqrt(1000)


def lists_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, rank int, movie_id long, title string, primary_genre string, score double")


def test_co_recommendation_counts_and_percent(spark):
    lists = lists_df(spark, [(1, 1, 100, "a", "Drama", 5.5), (1, 2, 200, "b", "Drama", 4.4), (1, 3, 300, "c", "War", 3.3),
                             (2, 1, 100, "a", "Drama", 5.5), (2, 2, 200, "b", "Drama", 2.2), (3, 1, 300, "c", "War", 1.1)])
    got = {(r.seed_movie_id, r.movie_id): (r.co_count, r.avg_score, r.similarity_pct)
           for r in sim.similar_items_all(lists).collect()}
    assert got[(100, 200)] == (2, pytest.approx(3.3), 100) and got[(100, 300)] == (1, 3.3, 50)
    assert got[(300, 100)] == (1, 5.5, 50)
    req = spark.createDataFrame([(9, 999), (8, 100)], "request_id long, movie_id long")
    assert {r.request_id for r in sim.similar_items_for_requests(req, lists).collect()} == {8}


def test_serving_cut_comes_before_the_filter(spark):
    lists = lists_df(spark, [(1, i, 100 + i, f"t{i}", "Drama" if i % 2 else "War", 5.5 - i * 0.1) for i in range(1, 11)])
    req = spark.createDataFrame([(1, "recommend", 1, 15, None), (2, "recommend", 1, None, ["War"]),
                                 (3, "recommend", 1, 3, ["drama"]), (4, "recommend", 2, 5, [])],
                                "request_id long, page string, user_id long, top_n int, genres array<string>")
    got = {}
    for r in rec.serve(req, lists).collect():
        got.setdefault(r.request_id, []).append((r.position, r.movie_id))
    assert len(got[1]) == 10 and [m for _, m in sorted(got[2])] == [102, 104, 106, 108, 110]
    assert 3 not in got and 4 not in got


def test_lists_and_stats_with_one_dominant_user(spark):
    # made-up ratings for the test: user 1 holds about a third of all rows
    rows = [(1, m, float(1 + (m * 7) % 5)) for m in range(3000)]
    rows += [(u, m, float(1 + (u + m) % 5)) for u in range(2, 200) for m in range(30)]
    clean = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    items = spark.createDataFrame([(m, f"t{m}", "Drama") for m in range(3000)], "movie_id long, title string, primary_genre string")
    lists = rec.standin_lists(clean, items)
    got = {}
    for r in lists.collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    want = {}
    for u, m, r in sorted(rows, key=lambda x: (x[0], -x[2], x[1])):
        want.setdefault(u, [])
        if len(want[u]) < 10:
            want[u].append(m)
    assert {u: [m for _, m in sorted(v)] for u, v in got.items()} == want
    counts = {r.user_id: r.num_ratings for r in stats.user_stats(clean).collect()}
    assert counts[1] == 3000 and counts[2] == 30


def test_any_number_of_genres(spark):
    # made-up catalogue with a hundred genre flags, and a lookup that repeats one and names one that isn't there
    names = [(i, f"Genre {i}", f"g{i}") for i in range(100)]
    lookup = spark.createDataFrame([*names, names[5], (200, "Absent", "absent")], "genre_id int, genre string, flag_column string")
    catalog = spark.range(1).selectExpr("id AS movie_id", "'t' AS title", "'1999' AS release_date", *(
        f"{int(i in (5, 90))} AS g{i}" for i in range(100)))
    row = cat.item_catalog(catalog, lookup).first()
    assert row.genres == ["Genre 5", "Genre 90"] and row.primary_genre == "Genre 5"
