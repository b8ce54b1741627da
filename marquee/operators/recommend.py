"""Recommendation lists from factor vectors, and the stored lists' uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.columns import display_score, short_title, star_count, stars
from marquee.operators.factor_index import build_index, lists_needed, search
from marquee.operators.scoring import blocked_top_k
from marquee.operators.topk import top_n, top_per_group

# Positions (1-based, by user_id) of the users whose lists are written for inspection.
SAMPLE_USER_POSITIONS = (1, 42, 100, 250, 500)


def _as_vectors(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), "features")


def recommend_top_n(user_factors: DataFrame, movie_factors: DataFrame, items: DataFrame, n: int = 10,
                    rank: int = 20) -> DataFrame:
    """Top ``n`` movies per trained user by dot product, rated movies included.

    The cut is taken over all trained movies; titles are joined afterwards, so
    an uncatalogued movie in the cut leaves the list short.
    """
    top = blocked_top_k(_as_vectors(user_factors, "user_id"), _as_vectors(movie_factors, "movie_id"), n, rank=rank)
    lists = top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"),
                       F.col("score").cast("float").alias("predicted_rating"))
    named = lists.join(items.select("movie_id", "title", "primary_genre", F.col("genres_text").alias("genres")), "movie_id")
    return named.select("user_id", "rank", "movie_id", "title", "primary_genre", "genres", "predicted_rating")


def recommend_unseen(user_factors: DataFrame, movie_factors: DataFrame, items: DataFrame, rated: DataFrame,
                     n: int = 10, rank: int = 20) -> DataFrame:
    """Exact top ``n`` catalogued movies per trained user among movies the user never rated.

    Rated pairs are excluded inside the scoring kernel, so a list is only
    short when the user has fewer than ``n`` candidates, however long the
    user's history is.
    """
    candidates = movie_factors.join(items.select("movie_id"), "movie_id", "left_semi")
    exclude = rated.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("cid"))
    top = blocked_top_k(_as_vectors(user_factors, "user_id"), _as_vectors(candidates, "movie_id"), n, rank=rank,
                        exclude=exclude)
    lists = top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"),
                       F.col("score").cast("float").alias("predicted_rating"))
    named = lists.join(items.select("movie_id", "title", "primary_genre"), "movie_id")
    return named.select("user_id", "rank", "movie_id", "title", "primary_genre", "predicted_rating")


def varied_lists(user_factors: DataFrame, movie_factors: DataFrame, items: DataFrame, rated: DataFrame, n: int = 10,
                 rank: int = 20, penalty: float = 0.1) -> DataFrame:
    """Top ``n`` unseen catalogued movies per trained user, where each further movie of a genre has to score higher.

    Filling a list from the top, a movie loses ``penalty`` for every one of its
    primary genre that is already in. Within a genre the best come first, so the
    j-th best can only enter after j - 1 others: its value is known beforehand, and
    the greedy list is the ``n`` highest values. No genre can place more than ``n``.
    """
    candidates = movie_factors.join(items.select("movie_id", "primary_genre"), "movie_id")
    best = blocked_top_k(_as_vectors(user_factors, "user_id"),
                         candidates.select(F.col("movie_id").alias("id"), "features", "primary_genre"), n, rank=rank,
                         exclude=rated.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("cid")),
                         group="primary_genre", penalty=penalty)
    valued = best.select("qid", "cid", "score", (F.col("score") - penalty * (F.col("rank") - 1)).alias("value"))
    lists = top_per_group(valued, ["qid"], [F.desc("value"), F.asc("cid")], n).select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"),
        F.col("score").cast("float").alias("predicted_rating"))
    named = lists.join(items.select("movie_id", "title", "primary_genre"), "movie_id")
    return named.select("user_id", "rank", "movie_id", "title", "primary_genre", "predicted_rating")


def recommend_users_per_item(user_factors: DataFrame, movie_factors: DataFrame, catalog: DataFrame, n: int = 10,
                             rank: int = 20) -> DataFrame:
    """Top ``n`` users per catalogued trained movie, with the movie's title."""
    titled = movie_factors.join(catalog.select("movie_id", F.col("title").alias("source_title")), "movie_id")
    top = blocked_top_k(_as_vectors(titled, "movie_id"), _as_vectors(user_factors, "user_id"), n, rank=rank)
    out = top.join(titled.select(F.col("movie_id").alias("qid"), "source_title"), "qid")
    return out.select(F.col("qid").alias("movie_id"), "source_title", "rank", F.col("cid").alias("user_id"),
                      F.col("score").cast("float").alias("score"))


def similar_by_factors(movie_factors: DataFrame, n: int = 10, rank: int = 20) -> DataFrame:
    """The ``n`` other movies closest by cosine of factor vectors (zero vectors excluded)."""
    v = _as_vectors(movie_factors, "movie_id")
    return _neighbours(blocked_top_k(v, v, n, rank=rank, exclude_self=True, cosine=True))


def similar_by_factor_index(movie_factors: DataFrame, n: int = 10, rank: int = 20, recall: float = 0.97) -> DataFrame:
    """As :func:`similar_by_factors`, but compared only within the nearest lists of an index.

    For catalogues too large to compare all pairs. So many lists are compared that about
    a share ``recall`` of the neighbours is found, as measured on a sample of the movies.
    """
    v = _as_vectors(movie_factors, "movie_id")
    index = build_index(v, rank)
    return _neighbours(search(index, v, n, lists_needed(index, n, recall), exclude_self=True))


def _neighbours(top: DataFrame) -> DataFrame:
    return top.select(F.col("qid").alias("movie_id"), "rank", F.col("cid").alias("similar_movie_id"),
                      F.col("score").alias("cosine"))


def similar_for_requests(resolved: DataFrame, movie_factors: DataFrame, items: DataFrame, n: int = 10,
                         rank: int = 20) -> DataFrame:
    """Answer similar-movie requests (request_id, movie_id) with the ``n`` catalogued movies closest by cosine.

    Only the requested seeds are scored, each once. A request without a movie_id,
    or whose seed has no vector, gets no rows.
    """
    seeds = (resolved.filter(F.col("movie_id").isNotNull())
             .select("request_id", F.col("movie_id").alias("seed_movie_id")))
    asked = movie_factors.join(seeds.select(F.col("seed_movie_id").alias("movie_id")), "movie_id", "left_semi")
    candidates = movie_factors.join(items.select("movie_id"), "movie_id", "left_semi")
    top = blocked_top_k(_as_vectors(asked, "movie_id"), _as_vectors(candidates, "movie_id"), n, rank=rank,
                        exclude_self=True, cosine=True)
    answers = top.select(F.col("qid").alias("seed_movie_id"), F.col("rank").alias("position"),
                         F.col("cid").alias("movie_id"), F.col("score").alias("cosine"))
    return (seeds.join(answers, "seed_movie_id").join(items.select("movie_id", "title", "primary_genre"), "movie_id")
            .select("request_id", "seed_movie_id", "position", "movie_id", "title", "primary_genre", "cosine"))


def genre_diversity(lists: DataFrame) -> DataFrame:
    """Per user, the distinct primary genres of the list and the share of the most common one."""
    per_genre = lists.groupBy("user_id", "primary_genre").agg(F.count(F.lit(1)).alias("n"))
    return per_genre.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_genres"),
                                            (F.max("n") / F.sum("n")).alias("top_genre_share"))


def rated_pairs_in_lists(lists: DataFrame, train_pairs: DataFrame) -> DataFrame:
    """How many list rows are pairs the user already rated in training."""
    flagged = lists.select("user_id", "movie_id").join(
        train_pairs.select("user_id", "movie_id").withColumn("_rated", F.lit(True)), ["user_id", "movie_id"], "left")
    return flagged.agg(F.count(F.lit(1)).alias("list_rows"),
                       F.count(F.col("_rated")).alias("rated_rows"),
                       F.count_distinct(F.when(F.col("_rated"), F.col("user_id"))).alias("users_affected"))


def sample_users(profiles: DataFrame, positions=SAMPLE_USER_POSITIONS) -> DataFrame:
    """The users at the given 1-based positions in user_id order."""
    first = profiles.select("user_id").distinct().orderBy("user_id").limit(max(positions))
    ranked = first.withColumn("_pos", F.row_number().over(Window.orderBy("user_id")))
    return ranked.filter(F.col("_pos").isin(*positions)).select("user_id")


def sample_recommendations(lists: DataFrame, profiles: DataFrame, positions=SAMPLE_USER_POSITIONS) -> DataFrame:
    """The list rows of the sample users."""
    return lists.join(sample_users(profiles, positions), "user_id", "left_semi")


def standin_lists(clean: DataFrame, items: DataFrame, n: int = 10, score_factor: float = 1.1) -> DataFrame:
    """Stored-list stand-ins from ratings: a user's ``n`` best-rated catalogued movies.

    Ordered by rating descending then movie_id; score = ``score_factor`` * rating.
    The per-user cut runs partially before the shuffle.
    """
    # keep catalogued movies through a join on the id column alone, cut each user's
    # list, and only then attach titles and genres to the (at most n) kept rows
    rated = clean.join(items.select("movie_id"), "movie_id", "left_semi")
    top = top_per_group(rated, ["user_id"], [F.desc("rating"), F.asc("movie_id")], n)
    named = top.join(items.select("movie_id", "title", "primary_genre"), "movie_id")
    return named.select("user_id", "rank", "movie_id", "title", "primary_genre",
                        (F.lit(score_factor) * F.col("rating").cast("double")).alias("score"))


def recommend_requests(lookups: DataFrame) -> DataFrame:
    """Distinct recommendation-page requests (rows sharing a request_id are copies)."""
    return lookups.filter(F.col("page") == "recommend").dropDuplicates(["request_id"])


def serve(requests: DataFrame, lists: DataFrame, default_n: int = 10) -> DataFrame:
    """Answer requests from stored lists: genre filter, score order, cut to top_n.

    A null or empty genre list keeps everything; matching is exact. The
    filter applies to the stored cut, so lists can come back short or empty.
    """
    joined = requests.select("request_id", "user_id", "top_n", "genres").join(lists, "user_id")
    keep = F.when(F.col("genres").isNull() | (F.size("genres") == 0), F.lit(True)).otherwise(
        F.array_contains(F.col("genres"), F.col("primary_genre")))
    kept = joined.filter(F.coalesce(keep, F.lit(False)))
    w = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("movie_id"))
    pos = kept.withColumn("position", F.row_number().over(w))
    served = pos.filter(F.col("position") <= F.coalesce(F.col("top_n"), F.lit(default_n)))
    return served.select("request_id", "position", "movie_id", "title", "primary_genre", "score")


def recommendation_cards(lists: DataFrame) -> DataFrame:
    """Display values of each stored row: capped score, star string and short title."""
    shown = display_score(F.col("score"))
    return lists.select("user_id", "movie_id", shown.alias("display_score"),
                        stars(star_count(shown)).alias("stars"), short_title(F.col("title")).alias("short_title"))


def genre_mix(lists: DataFrame) -> DataFrame:
    """Primary-genre counts within each user's list."""
    return lists.groupBy("user_id", "primary_genre").agg(F.count(F.lit(1)).alias("count"))


def genre_coverage(lists: DataFrame, genre_stats: DataFrame, n: int = 12) -> DataFrame:
    """Recommendation count beside rating count per primary genre, top ``n`` by recommendations."""
    recs = lists.groupBy("primary_genre").agg(F.count(F.lit(1)).alias("rec_count"))
    both = recs.join(genre_stats.select("primary_genre", "total_ratings"), "primary_genre")
    ranked = top_n(both, [F.desc("rec_count"), F.asc("primary_genre")], n)
    return ranked.select("rank", "primary_genre", "rec_count", "total_ratings")


def page_answers(served: DataFrame, requests: DataFrame, profiles: DataFrame, cards: DataFrame) -> DataFrame:
    """Each served card beside the requesting user's display profile (null when unknown)."""
    who = requests.select("request_id", "user_id")
    out = (served.join(who, "request_id")
                 .join(profiles, "user_id", "left")
                 .join(cards.select("user_id", "movie_id", "display_score", "stars"), ["user_id", "movie_id"], "left"))
    return out.select("request_id", "position", "movie_id", "title", "display_score", "stars", "age",
                      "gender_label", "occupation_title")


def for_users(lists: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``lists`` whose user_id is in ``users`` (a semi-join, no list is moved)."""
    return lists.join(users.select("user_id").distinct(), "user_id", "left_semi")


def order_recs(lists: DataFrame, key: str = "user_id", score: str = "predicted_rating") -> DataFrame:
    """Sort lists for writing: by ``key`` ascending, then score descending, then movie_id."""
    return lists.orderBy(F.asc(key), F.desc(score), F.asc("movie_id"))


def flatten_recs(nested: DataFrame, key: str, array_col: str, item_field: str, score_field: str,
                 item_name: str, score_name: str) -> DataFrame:
    """One row per element of an array of (item, score) structs, numbered from 1 in rank."""
    exploded = nested.select(key, F.posexplode(array_col).alias("pos", "rec"))
    return exploded.select(key, (F.col("pos") + 1).alias("rank"), F.col(f"rec.{item_field}").alias(item_name),
                           F.col(f"rec.{score_field}").alias(score_name))


def mllib_top_n(model, prepared, items: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` lists from MLlib's own blocked recommender, mapped back to 64-bit ids.

    The same lists as :func:`recommend_top_n` up to the order of exact ties,
    which MLlib leaves open.
    """
    nested = model.recommendForAllUsers(n)
    flat = flatten_recs(nested, "u", "recommendations", "m", "rating", "m", "predicted_rating")
    lists = flat.join(prepared.users, "u").join(prepared.movies, "m")
    named = lists.join(items.select("movie_id", "title", "primary_genre", F.col("genres_text").alias("genres")), "movie_id")
    return named.select("user_id", "rank", "movie_id", "title", "primary_genre", "genres", "predicted_rating")
