"""Profiling jobs: rating, catalogue, activity and audience statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import demographics as demo
from marquee.operators import stats
from marquee.plans import common
from marquee.plans.common import CLEAN_RATINGS_CTE, CURRENT_VIEWERS_CTE, ITEM_CATALOG_CTE, with_views
from marquee.sources.tables import read_table

RATINGS_AND_ITEMS = with_views(CLEAN_RATINGS_CTE, ITEM_CATALOG_CTE)
ALL_VIEWS = with_views(CLEAN_RATINGS_CTE, ITEM_CATALOG_CTE, CURRENT_VIEWERS_CTE)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the clean ratings and both dimensions, and the rating-matrix density."""
    return stats.dataset_summary(common.clean_ratings(spark, data_dir), common.profiles(spark, data_dir),
                                 common.items(spark, data_dir))


DATASET_SUMMARY_SQL = ALL_VIEWS + """
SELECT r.n AS num_ratings, u.n AS num_users, m.n AS num_movies,
       CAST(r.n AS DOUBLE) / nullif(CAST(u.n * m.n AS DOUBLE), 0) * 100.0 AS density
FROM (SELECT count(*) AS n FROM clean_ratings) r, (SELECT count(*) AS n FROM current_viewers) u,
     (SELECT count(*) AS n FROM item_catalog) m
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per star value, with a display label."""
    return stats.rating_distribution(common.clean_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT rating, count(*) AS count, printf('%.1f ★', rating) AS label FROM clean_ratings GROUP BY rating
"""


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each star value's percentage of all clean ratings."""
    return stats.rating_shares(stats.rating_distribution(common.clean_ratings(spark, data_dir)))


RATING_SHARES_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT rating, count(*) AS count, count(*) / sum(count(*)) OVER () * 100.0 AS pct FROM clean_ratings GROUP BY rating
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean and most common star value of the clean ratings."""
    return stats.rating_summary(stats.rating_distribution(common.clean_ratings(spark, data_dir)))


RATING_SUMMARY_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT sum(c) AS total, sum(rating * c) / sum(c) AS mean_rating, arg_max(rating, c * 10 - rating) AS mode_rating
FROM (SELECT rating, count(*) AS c FROM clean_ratings GROUP BY rating) d
"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each movie's clean ratings."""
    return stats.item_stats(common.clean_ratings(spark, data_dir))


ITEM_STATS_EXPR = """count(*) AS num_ratings, sum(rating) / count(*) AS avg_rating,
       CASE WHEN count(*) > 1 THEN sqrt(greatest(0.0, (sum(rating * rating) - sum(rating) * sum(rating) / count(*)) / (count(*) - 1))) END AS std_rating"""

ITEM_STATS_SQL = with_views(CLEAN_RATINGS_CTE) + f"""
SELECT movie_id, {ITEM_STATS_EXPR} FROM clean_ratings GROUP BY movie_id
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalogued movies with most ratings, with title, primary genre and statistics."""
    return stats.most_rated(stats.item_stats(common.clean_ratings(spark, data_dir)), common.items(spark, data_dir), 10)


MOST_RATED_MOVIES_SQL = RATINGS_AND_ITEMS + f""",
s AS (SELECT movie_id, {ITEM_STATS_EXPR} FROM clean_ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title, primary_genre,
       num_ratings, avg_rating, std_rating
FROM s JOIN item_catalog USING (movie_id)
ORDER BY num_ratings DESC, movie_id LIMIT 10
"""


def most_rated_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most-rated catalogued movies with their mean scaled to 0..1 among them."""
    return stats.most_rated_scaled(stats.item_stats(common.clean_ratings(spark, data_dir)), common.items(spark, data_dir), 15)


MOST_RATED_SCALED_SQL = RATINGS_AND_ITEMS + f""",
s AS (SELECT movie_id, {ITEM_STATS_EXPR} FROM clean_ratings GROUP BY movie_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title,
             num_ratings, avg_rating
      FROM s JOIN item_catalog USING (movie_id) ORDER BY num_ratings DESC, movie_id LIMIT 15)
SELECT rank, movie_id, title, num_ratings, avg_rating,
       CASE WHEN max(avg_rating) OVER () <> min(avg_rating) OVER ()
            THEN (avg_rating - min(avg_rating) OVER ()) / (max(avg_rating) OVER () - min(avg_rating) OVER ()) END AS scaled_avg
FROM t
"""


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, mean, rating rows and distinct movies per primary genre."""
    return stats.genre_stats(common.clean_ratings(spark, data_dir), common.items(spark, data_dir))


GENRE_STATS_SQL = RATINGS_AND_ITEMS + """
SELECT primary_genre, count(*) AS total_ratings, sum(rating) / count(*) AS avg_rating, count(*) AS item_rows,
       count(DISTINCT movie_id) AS distinct_items
FROM clean_ratings JOIN item_catalog USING (movie_id) GROUP BY primary_genre
"""


def genre_stats_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, mean and distinct movies per genre, crediting every genre of a movie."""
    return stats.genre_stats_all_genres(common.clean_ratings(spark, data_dir), common.items(spark, data_dir))


GENRE_STATS_ALL_GENRES_SQL = RATINGS_AND_ITEMS + """
SELECT genre, count(*) AS total_ratings, sum(rating) / count(*) AS avg_rating, count(DISTINCT movie_id) AS distinct_items
FROM (SELECT r.movie_id, r.rating, unnest(i.genres) AS genre FROM clean_ratings r JOIN item_catalog i USING (movie_id)) x
GROUP BY genre
"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen primary genres with most ratings."""
    return stats.top_genres(genre_stats(spark, data_dir), 15)


TOP_GENRES_SQL = RATINGS_AND_ITEMS + """,
g AS (SELECT primary_genre, count(*) AS total_ratings, sum(rating) / count(*) AS avg_rating
      FROM clean_ratings JOIN item_catalog USING (movie_id) GROUP BY primary_genre)
SELECT CAST(row_number() OVER (ORDER BY total_ratings DESC, primary_genre) AS INTEGER) AS rank, primary_genre,
       total_ratings, avg_rating
FROM g ORDER BY total_ratings DESC, primary_genre LIMIT 15
"""


def catalog_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries and their share per primary genre."""
    return stats.catalog_by_genre(common.items(spark, data_dir))


CATALOG_BY_GENRE_SQL = with_views(ITEM_CATALOG_CTE) + """
SELECT primary_genre, count(*) AS num_items, count(*) / sum(count(*)) OVER () * 100.0 AS pct
FROM item_catalog GROUP BY primary_genre
"""


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary genres with ratings, numbered in code-point order, for a genre filter."""
    return stats.genre_options(genre_stats(spark, data_dir))


GENRE_OPTIONS_SQL = RATINGS_AND_ITEMS + """
SELECT CAST(row_number() OVER (ORDER BY primary_genre) AS INTEGER) AS position, primary_genre
FROM (SELECT DISTINCT primary_genre FROM clean_ratings JOIN item_catalog USING (movie_id)) g
"""


def title_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null titles, compared exactly and numbered in code-point order, for a title search."""
    return cat.title_options(read_table(spark, data_dir, "movie_catalog"))


TITLE_OPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS position, title
FROM (SELECT DISTINCT title FROM movie_catalog WHERE title IS NOT NULL) t
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several catalogue entries, with their ids."""
    return cat.duplicate_titles(read_table(spark, data_dir, "movie_catalog"))


DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS num_entries, list(movie_id ORDER BY movie_id) AS movie_ids, min(movie_id) AS first_movie_id
FROM movie_catalog WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each similar-movie request's title mapped to the lowest catalogue id holding exactly that title."""
    requests = read_table(spark, data_dir, "lookups").filter("page = 'similar'").dropDuplicates(["request_id"])
    return cat.resolve_titles(requests.select("request_id", "title"), read_table(spark, data_dir, "movie_catalog"))


RESOLVE_TITLES_SQL = """
WITH req AS (SELECT DISTINCT request_id, title FROM lookups WHERE page = 'similar'),
t AS (SELECT title, min(movie_id) AS movie_id, count(*) AS matches FROM movie_catalog WHERE title IS NOT NULL GROUP BY title)
SELECT r.request_id, r.title, t.movie_id, coalesce(t.matches, 0) AS matches FROM req r LEFT JOIN t USING (title)
"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of clean ratings per user."""
    return stats.user_stats(common.clean_ratings(spark, data_dir))


USER_STATS_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT user_id, count(*) AS num_ratings, sum(rating) / count(*) AS avg_rating FROM clean_ratings GROUP BY user_id
"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest, mean and exact median of ratings per user."""
    return stats.activity_summary(stats.user_stats(common.clean_ratings(spark, data_dir)))


ACTIVITY_SUMMARY_SQL = with_views(CLEAN_RATINGS_CTE) + """
SELECT min(n) AS min_ratings, max(n) AS max_ratings, avg(n) AS mean_ratings, CAST(median(n) AS DOUBLE) AS median_ratings
FROM (SELECT user_id, count(*) AS n FROM clean_ratings GROUP BY user_id) u
"""


def approx_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the activity summary, with an approximate median of bounded memory."""
    return stats.approx_activity_summary(stats.user_stats(common.clean_ratings(spark, data_dir)))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of ratings per user in 40 bins."""
    return stats.activity_histogram(stats.user_stats(common.clean_ratings(spark, data_dir)), 40)


def histogram_sql(values_sql: str, bins: int, extra: str = "") -> str:
    """Equal-width histogram of ``x`` in ``values_sql`` with every bin listed."""
    return f"""
, v AS ({values_sql}),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 {extra} FROM v),
r AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE CAST(lo0 AS DOUBLE) END AS lo,
                CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE CAST(hi0 AS DOUBLE) END AS hi FROM r0 WHERE lo0 IS NOT NULL),
b AS (SELECT least({bins}, CAST(floor((x - lo) * {bins}.0 / (hi - lo)) AS INTEGER) + 1) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / {bins}.0) AS lower,
       lo + g.bin * ((hi - lo) / {bins}.0) AS upper, coalesce(c.n, 0) AS users {', mean_age' if extra else ''}
FROM r, range(1, {bins} + 1) g(bin) LEFT JOIN c ON c.bin = g.bin
"""


ACTIVITY_HISTOGRAM_SQL = with_views(CLEAN_RATINGS_CTE)[:-1] + histogram_sql(
    "SELECT count(*) AS x FROM clean_ratings GROUP BY user_id", 40)


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per primary genre from mergeable sketches."""
    return stats.approx_distinct_raters_per_genre(common.clean_ratings(spark, data_dir), common.items(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of known ages in 20 bins, with the mean age."""
    return demo.age_histogram(common.profiles(spark, data_dir), 20)


AGE_HISTOGRAM_SQL = with_views(CURRENT_VIEWERS_CTE)[:-1] + histogram_sql(
    "SELECT age AS x FROM current_viewers WHERE age IS NOT NULL", 20, extra=", avg(x) AS mean_age")


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per right-closed age group; every group has a row."""
    return demo.age_groups(common.profiles(spark, data_dir))


AGE_GROUP_CASE = """CASE WHEN age > 0 AND age <= 18 THEN 1 WHEN age > 18 AND age <= 25 THEN 2 WHEN age > 25 AND age <= 35 THEN 3
            WHEN age > 35 AND age <= 45 THEN 4 WHEN age > 45 AND age <= 55 THEN 5 WHEN age > 55 AND age <= 100 THEN 6 END"""
AGE_LABELS_SQL = "['<18', '18-24', '25-34', '35-44', '45-54', '55+']"

AGE_GROUPS_SQL = with_views(CURRENT_VIEWERS_CTE) + f"""
, c AS (SELECT {AGE_GROUP_CASE} AS bucket, count(*) AS n FROM current_viewers GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, {AGE_LABELS_SQL}[g.bucket] AS age_group, coalesce(c.n, 0) AS users
FROM range(1, 7) g(bucket) LEFT JOIN c ON c.bucket = g.bucket
"""


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and share per stored gender value, with a display label."""
    return demo.gender_split(common.profiles(spark, data_dir))


GENDER_LABEL_SQL = "CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE gender END"

GENDER_SPLIT_SQL = with_views(CURRENT_VIEWERS_CTE) + f"""
SELECT gender, {GENDER_LABEL_SQL} AS label, count(*) AS users, count(*) / sum(count(*)) OVER () * 100.0 AS pct
FROM current_viewers GROUP BY gender
"""


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored occupation, ranked."""
    return demo.occupation_counts(common.profiles(spark, data_dir))


OCCUPATION_COUNTS_SQL = with_views(CURRENT_VIEWERS_CTE) + """
SELECT occupation, count(*) AS users, CAST(row_number() OVER (ORDER BY count(*) DESC, occupation) AS INTEGER) AS rank
FROM current_viewers WHERE occupation IS NOT NULL GROUP BY occupation
"""


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve most common occupations."""
    return demo.top_occupations(demo.occupation_counts(common.profiles(spark, data_dir)), 12)


TOP_OCCUPATIONS_SQL = "SELECT * FROM (" + OCCUPATION_COUNTS_SQL + ") t WHERE rank <= 12"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display profile per user: age, gender label and title-cased occupation."""
    return demo.user_profiles(common.profiles(spark, data_dir))


TITLE_CASE_SQL = "array_to_string(list_transform(string_split(lower(occupation), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

USER_PROFILES_SQL = with_views(CURRENT_VIEWERS_CTE) + f"""
SELECT user_id, age, {GENDER_LABEL_SQL} AS gender_label, {TITLE_CASE_SQL} AS occupation_title FROM current_viewers
"""


def genre_stats_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, mean and raters per (age group, primary genre)."""
    return demo.genre_stats_by_age_group(common.clean_ratings(spark, data_dir), common.items(spark, data_dir),
                                         common.profiles(spark, data_dir))


GENRE_STATS_BY_AGE_GROUP_SQL = ALL_VIEWS + f"""
SELECT {AGE_LABELS_SQL}[{AGE_GROUP_CASE}] AS age_group, primary_genre, count(*) AS total_ratings,
       sum(rating) / count(*) AS avg_rating, count(DISTINCT user_id) AS raters
FROM clean_ratings JOIN item_catalog USING (movie_id) JOIN current_viewers USING (user_id)
WHERE {AGE_GROUP_CASE} IS NOT NULL
GROUP BY 1, 2
"""


def genre_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, mean and raters per (stored gender, primary genre)."""
    return demo.genre_stats_by_gender(common.clean_ratings(spark, data_dir), common.items(spark, data_dir),
                                      common.profiles(spark, data_dir))


GENRE_STATS_BY_GENDER_SQL = ALL_VIEWS + """
SELECT gender, primary_genre, count(*) AS total_ratings, sum(rating) / count(*) AS avg_rating,
       count(DISTINCT user_id) AS raters
FROM clean_ratings JOIN item_catalog USING (movie_id) JOIN current_viewers USING (user_id)
GROUP BY 1, 2
"""


def occupation_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, rating volume and mean rating per stored occupation."""
    return demo.occupation_rating_stats(common.clean_ratings(spark, data_dir), common.profiles(spark, data_dir))


OCCUPATION_RATING_STATS_SQL = with_views(CLEAN_RATINGS_CTE, CURRENT_VIEWERS_CTE) + """
SELECT occupation, count(DISTINCT user_id) AS raters, count(*) AS total_ratings, sum(rating) / count(*) AS avg_rating
FROM clean_ratings JOIN current_viewers USING (user_id) GROUP BY occupation
"""


def never_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries that no clean rating names, for catalogue clean-up."""
    return stats.never_rated(common.items(spark, data_dir), common.clean_ratings(spark, data_dir))


NEVER_RATED_MOVIES_SQL = RATINGS_AND_ITEMS + """
SELECT movie_id, title, primary_genre, year FROM item_catalog
WHERE movie_id NOT IN (SELECT movie_id FROM clean_ratings)
"""


def rating_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late ratings arrive, per arrival day: the input for choosing stream lateness limits."""
    return stats.arrival_delay(read_table(spark, data_dir, "movie_ratings"))


RATING_ARRIVAL_DELAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS arrival_day, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS untimed,
       count(*) FILTER (WHERE loaded_at > ts + INTERVAL 7 DAY) AS late,
       max((epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9) AS max_delay_hours
FROM movie_ratings GROUP BY 1
"""
