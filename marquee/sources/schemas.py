"""Declared schemas of the input tables.

Every reader in the package passes one of these schemas, so a file whose
columns drift fails loudly instead of being silently re-inferred.
"""

from pyspark.sql import types as T

# Genre flag columns of the catalogue, in the catalogue's genre order.
GENRE_FLAG_COLUMNS = [
    "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical",
    "mystery", "romance", "sci_fi", "thriller", "war", "western",
]

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# 24 fields: five descriptive fields, the `unknown` flag and 18 genre flags.
MOVIE_CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("unknown", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in GENRE_FLAG_COLUMNS]
)

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
])

GENRE_NAMES = T.StructType([
    T.StructField("genre_id", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("flag_column", T.StringType()),
])

OCCUPATION_NAMES = T.StructType([
    T.StructField("occupation", T.StringType()),
])

INPUT_SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "movie_catalog": MOVIE_CATALOG,
    "viewers": VIEWERS,
    "lookups": LOOKUPS,
    "genre_names": GENRE_NAMES,
    "occupation_names": OCCUPATION_NAMES,
}
