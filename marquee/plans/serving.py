"""Dashboard jobs over stored recommendation lists.

The stored lists here are stand-ins built from ratings (each user's best-rated
catalogued movies), so that serving, display and co-recommendation have exact
answers that do not depend on a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import demographics as demo
from marquee.operators import recommend as rec
from marquee.operators import similarity as sim
from marquee.operators import stats
from marquee.operators.cleaning import valid_ratings
from marquee.operators.uptake import rating_events, uptake
from marquee.plans import common
from marquee.plans.common import CLEAN_RATINGS_CTE, CURRENT_VIEWERS_CTE, ITEM_CATALOG_CTE, with_views
from marquee.plans.profiling import GENDER_LABEL_SQL, TITLE_CASE_SQL
from marquee.sources.tables import read_table


def stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lists used for serving: each user's ten best-rated catalogued movies."""
    return rec.standin_lists(common.clean_ratings(spark, data_dir), common.items(spark, data_dir))


def standin_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-list stand-ins built from ratings, with rank, title, genre and score."""
    return stored_lists(spark, data_dir)


STANDIN_LISTS_CTE = """standin_lists AS (
  SELECT user_id, CAST(rn AS INTEGER) AS rank, movie_id, title, primary_genre, 1.1 * rating AS score FROM (
    SELECT r.user_id, r.movie_id, r.rating, i.title, i.primary_genre,
           row_number() OVER (PARTITION BY r.user_id ORDER BY r.rating DESC, r.movie_id) AS rn
    FROM clean_ratings r JOIN item_catalog i USING (movie_id)) t
  WHERE rn <= 10)"""

LISTS_VIEWS = with_views(CLEAN_RATINGS_CTE, ITEM_CATALOG_CTE, STANDIN_LISTS_CTE)

STANDIN_LISTS_SQL = LISTS_VIEWS + "SELECT * FROM standin_lists"

SERVE_CTE = """requests AS (SELECT DISTINCT request_id, user_id, top_n, genres FROM lookups WHERE page = 'recommend'),
served AS (
  SELECT request_id, CAST(pos AS INTEGER) AS position, movie_id, title, primary_genre, score FROM (
    SELECT q.request_id, s.movie_id, s.title, s.primary_genre, s.score, q.top_n,
           row_number() OVER (PARTITION BY q.request_id ORDER BY s.score DESC, s.movie_id) AS pos
    FROM requests q JOIN standin_lists s USING (user_id)
    WHERE q.genres IS NULL OR len(q.genres) = 0 OR list_contains(q.genres, s.primary_genre)) t
  WHERE pos <= coalesce(top_n, 10))"""


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the recommendation-page requests from the stored lists."""
    requests = rec.recommend_requests(read_table(spark, data_dir, "lookups"))
    return rec.serve(requests, stored_lists(spark, data_dir))


SERVE_RECOMMENDATIONS_SQL = LISTS_VIEWS + ", " + SERVE_CTE + " SELECT * FROM served"


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the lists work: for each movie shown on request, the ratings that the user gave it afterwards."""
    requests = rec.recommend_requests(read_table(spark, data_dir, "lookups"))
    served = rec.serve(requests, stored_lists(spark, data_dir))
    shown = served.join(requests.select("request_id", "user_id", "asked_at"), "request_id")
    return uptake(shown, rating_events(valid_ratings(read_table(spark, data_dir, "movie_ratings"))))


RECOMMENDATION_UPTAKE_SQL = LISTS_VIEWS + ", " + SERVE_CTE + """,
shown AS (SELECT s.request_id, s.position, s.movie_id, l.user_id, l.asked_at
          FROM served s JOIN (SELECT DISTINCT request_id, user_id, asked_at FROM lookups) l USING (request_id)),
events AS (SELECT row_number() OVER () AS event, * FROM (
  SELECT DISTINCT * FROM movie_ratings WHERE rating IN (1, 2, 3, 4, 5) AND ts IS NOT NULL) t),
credited AS (
  SELECT s.request_id, e.movie_id, e.ts, e.rating
  FROM events e JOIN shown s ON s.user_id = e.user_id AND s.movie_id = e.movie_id AND s.asked_at < e.ts
  QUALIFY row_number() OVER (PARTITION BY e.event ORDER BY s.asked_at DESC, s.request_id DESC) = 1),
firsts AS (SELECT *, count(*) OVER (PARTITION BY request_id, movie_id) AS n FROM credited
           QUALIFY row_number() OVER (PARTITION BY request_id, movie_id ORDER BY ts, rating DESC) = 1)
SELECT request_id, position, movie_id, asked_at, coalesce(n, 0) AS ratings_after, ts AS first_rated_at,
       CAST(rating AS DOUBLE) AS first_rating
FROM shown LEFT JOIN firsts USING (request_id, movie_id)
"""

CARDS_CTE = """cards AS (
  SELECT user_id, movie_id, least(5.0, round_even(score, 2)) AS display_score,
         repeat('★', CAST(greatest(0, least(5, round_even(least(5.0, round_even(score, 2)), 0))) AS INTEGER))
         || repeat('☆', 5 - CAST(greatest(0, least(5, round_even(least(5.0, round_even(score, 2)), 0))) AS INTEGER)) AS stars,
         CASE WHEN length(title) > 20 THEN substring(title, 1, 20) || '...' ELSE title END AS short_title
  FROM standin_lists)"""


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display score, star string and short title of every stored list row."""
    return rec.recommendation_cards(stored_lists(spark, data_dir))


RECOMMENDATION_CARDS_SQL = LISTS_VIEWS + ", " + CARDS_CTE + " SELECT * FROM cards"


def genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-genre counts within each user's stored list."""
    return rec.genre_mix(stored_lists(spark, data_dir))


GENRE_MIX_SQL = LISTS_VIEWS + "SELECT user_id, primary_genre, count(*) AS count FROM standin_lists GROUP BY 1, 2"


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations beside ratings per primary genre, for the twelve most recommended genres."""
    genre_stats = stats.genre_stats(common.clean_ratings(spark, data_dir), common.items(spark, data_dir))
    return rec.genre_coverage(stored_lists(spark, data_dir), genre_stats)


GENRE_COVERAGE_SQL = LISTS_VIEWS + """,
rc AS (SELECT primary_genre, count(*) AS rec_count FROM standin_lists GROUP BY 1),
gs AS (SELECT primary_genre, count(*) AS total_ratings FROM clean_ratings JOIN item_catalog USING (movie_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rec_count DESC, primary_genre) AS INTEGER) AS rank, primary_genre, rec_count, total_ratings
FROM rc JOIN gs USING (primary_genre) ORDER BY rec_count DESC, primary_genre LIMIT 12
"""


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored list contains each movie."""
    return sim.item_audience(stored_lists(spark, data_dir))


ITEM_AUDIENCE_SQL = LISTS_VIEWS + "SELECT movie_id, count(DISTINCT user_id) AS audience FROM standin_lists GROUP BY 1"


def item_audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (movie, user) pairs behind each movie's audience, with the list position."""
    return sim.item_audience_members(stored_lists(spark, data_dir))


ITEM_AUDIENCE_MEMBERS_SQL = LISTS_VIEWS + "SELECT movie_id, user_id, rank FROM standin_lists"

CO_CTE = """aud AS (SELECT movie_id AS seed_movie_id, count(*) AS n FROM standin_lists GROUP BY 1),
co AS (
  SELECT a.movie_id AS seed_movie_id, b.movie_id, count(*) AS co_count, avg(b.score) AS avg_score,
         any_value(b.title) AS title, any_value(b.primary_genre) AS primary_genre
  FROM standin_lists a JOIN standin_lists b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2),
ranked AS (
  SELECT co.*, CAST(least(100, floor(CAST(co_count AS DOUBLE) / aud.n * 100)) AS INTEGER) AS similarity_pct,
         CAST(row_number() OVER (PARTITION BY co.seed_movie_id ORDER BY co_count DESC, movie_id) AS INTEGER) AS position
  FROM co JOIN aud USING (seed_movie_id))"""


def similar_items_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most co-recommended movies of every movie in the stored lists."""
    return sim.similar_items_all(stored_lists(spark, data_dir), 10)


SIMILAR_ITEMS_ALL_SQL = LISTS_VIEWS + ", " + CO_CTE + """
SELECT seed_movie_id, position, movie_id, co_count, avg_score, similarity_pct FROM ranked WHERE position <= 10
"""


def similar_items_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most co-recommended movies of every seed, by count, with mean score."""
    return sim.similar_items_notebook(stored_lists(spark, data_dir), 15)


SIMILAR_ITEMS_NOTEBOOK_SQL = LISTS_VIEWS + ", " + CO_CTE + """
SELECT seed_movie_id, position, movie_id, co_count, avg_score FROM ranked WHERE position <= 15
"""


def similar_items_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the similar-movie requests: co-recommended movies of the resolved seed."""
    requests = read_table(spark, data_dir, "lookups").filter("page = 'similar'").dropDuplicates(["request_id"])
    resolved = cat.resolve_titles(requests.select("request_id", "title"), read_table(spark, data_dir, "movie_catalog"))
    return sim.similar_items_for_requests(resolved, stored_lists(spark, data_dir), 10)


SIMILAR_ITEMS_FOR_LOOKUPS_SQL = LISTS_VIEWS + ", " + CO_CTE + """,
req AS (SELECT DISTINCT request_id, title FROM lookups WHERE page = 'similar'),
res AS (SELECT r.request_id, min(c.movie_id) AS seed_movie_id FROM req r JOIN movie_catalog c ON c.title = r.title
        GROUP BY r.request_id)
SELECT res.request_id, ranked.seed_movie_id, position, movie_id, title, primary_genre, co_count, avg_score, similarity_pct
FROM res JOIN ranked USING (seed_movie_id) WHERE position <= 10
"""


def recommendation_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served card beside the requesting user's display profile."""
    lists = stored_lists(spark, data_dir)
    requests = rec.recommend_requests(read_table(spark, data_dir, "lookups"))
    served = rec.serve(requests, lists)
    profiles = demo.user_profiles(common.profiles(spark, data_dir))
    return rec.page_answers(served, requests, profiles, rec.recommendation_cards(lists))


RECOMMENDATION_PAGE_REQUESTS_SQL = with_views(CLEAN_RATINGS_CTE, ITEM_CATALOG_CTE, STANDIN_LISTS_CTE, CURRENT_VIEWERS_CTE) + \
    ", " + SERVE_CTE + ", " + CARDS_CTE + f""",
prof AS (SELECT user_id, age, {GENDER_LABEL_SQL} AS gender_label, {TITLE_CASE_SQL} AS occupation_title FROM current_viewers)
SELECT s.request_id, s.position, s.movie_id, s.title, c.display_score, c.stars, p.age, p.gender_label, p.occupation_title
FROM served s JOIN requests q USING (request_id) LEFT JOIN prof p ON p.user_id = q.user_id
LEFT JOIN cards c ON c.user_id = q.user_id AND c.movie_id = s.movie_id
"""
