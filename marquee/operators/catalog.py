"""The catalogue dimension and the title lookups built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import numbered

UNKNOWN = "Unknown"


def genre_order(genre_names: DataFrame, columns: list[str], skip_flags: tuple[str, ...] = ("unknown",)
                ) -> list[tuple[str, str]]:
    """(flag column, display name) pairs in genre_id order for the flags among ``columns``, skipping ``skip_flags``.

    The pairs are read once, to build one column expression for the catalogue;
    there are no more of them than the catalogue has columns.
    """
    flags = [c for c in columns if c not in skip_flags]
    rows = (genre_names.filter(F.col("flag_column").isin(flags)).groupBy("flag_column")
            .agg(F.min(F.struct("genre_id", "genre")).alias("g")).orderBy("g").collect())
    return [(r["flag_column"], r["g"]["genre"]) for r in rows]


def decode_genres(genres: list[tuple[str, str]]) -> F.Column:
    """Names of the flags equal to 1, in lookup order; ``['Unknown']`` when none is set."""
    named = F.array_compact(F.array(*[F.when(F.col(flag) == 1, F.lit(name)) for flag, name in genres]))
    return F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(UNKNOWN)))


def release_year(release_date: F.Column) -> F.Column:
    """First run of four ASCII digits in the release date; ``Unknown`` when there is none."""
    found = F.regexp_extract(release_date, "([0-9]{4})", 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(UNKNOWN))


def item_catalog(catalog: DataFrame, genre_names: DataFrame) -> DataFrame:
    """movie_id, title, genres, genres_text, primary_genre, year: one row per entry.

    A narrow projection of the catalogue: no shuffle.
    """
    genres = decode_genres(genre_order(genre_names, catalog.columns))
    return (catalog
            .select("movie_id", "title", genres.alias("genres"), release_year(F.col("release_date")).alias("year"))
            .select("movie_id", "title", "genres",
                    F.array_join("genres", "|").alias("genres_text"),
                    F.element_at("genres", 1).alias("primary_genre"),
                    "year"))


def title_options(catalog: DataFrame) -> DataFrame:
    """Distinct non-null titles, compared exactly, numbered in code-point order."""
    titles = catalog.filter(F.col("title").isNotNull()).select("title").distinct()
    return numbered(titles, "title", "position").select("position", "title")


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Titles held by two or more entries, with their ids ascending."""
    grouped = (catalog.filter(F.col("title").isNotNull())
               .groupBy("title")
               .agg(F.count(F.lit(1)).alias("num_entries"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
                    F.min("movie_id").alias("first_movie_id")))
    return grouped.filter(F.col("num_entries") > 1).select("title", "num_entries", "movie_ids", "first_movie_id")


def resolve_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each request's title to the lowest catalogue id with exactly that title.

    ``requests`` has request_id and title; the result adds movie_id (null when
    nothing matches) and matches (how many entries hold the title).
    """
    by_title = (catalog.filter(F.col("title").isNotNull())
                .groupBy("title").agg(F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("matches")))
    out = requests.join(by_title, "title", "left")
    return out.select("request_id", "title", "movie_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
