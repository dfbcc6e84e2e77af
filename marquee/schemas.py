"""Declared schemas of every layer, shared by the jobs that write and read them.

The catalogue moves through four shapes: raw landed inputs (HTML pages and JSON
bodies as text), bronze (search results as nested arrays), silver (one flat,
cleaned row per search result) and gold (the serving tables ``movies`` and
``movie_genres``).  Each schema is declared once here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- search results ---------------------------------------------------------

#: One movie of a search-by-name answer, in the order the service returns it.
MOVIE = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("id", T.LongType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("media_type", T.StringType()),
    ]
)
MOVIE_FIELDS = [f.name for f in MOVIE.fields]

#: A search answer body: the first page of results.
SEARCH_BODY = T.StructType([T.StructField("results", T.ArrayType(MOVIE))])


def search_body_with(fields: list[str]) -> T.StructType:
    """The search body schema with each result narrowed to ``fields`` (the parser builds only those)."""
    movie = T.StructType([f for f in MOVIE.fields if f.name in fields])
    return T.StructType([T.StructField("results", T.ArrayType(movie))])

#: Bronze: one row per looked-up name and crawl date, results kept nested.
SEARCH_BRONZE = T.StructType(
    [
        T.StructField("crawl_date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("movie_results", T.ArrayType(MOVIE)),
    ]
)


def bronze_with(fields: list[str]) -> T.StructType:
    """The bronze schema with each movie narrowed to ``fields``."""
    movie = T.StructType([f for f in MOVIE.fields if f.name in fields])
    return T.StructType(
        [
            T.StructField("crawl_date", T.DateType()),
            T.StructField("name", T.StringType()),
            T.StructField("movie_results", T.ArrayType(movie)),
        ]
    )


#: Silver: the movie fields, release date parsed, plus its partition columns.
SILVER = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "release_date" else f.dataType)
        for f in MOVIE.fields
    ]
    + [
        T.StructField("release_year", T.IntegerType()),
        T.StructField("release_month", T.IntegerType()),
    ]
)
SILVER_FIELDS = [f.name for f in SILVER.fields]
SILVER_PARTITIONS = ["release_year", "release_month"]

# --- gold -------------------------------------------------------------------

#: The gold ``movies`` columns in table order.
GOLD_MOVIE_COLUMNS = [
    "id",
    "adult",
    "backdrop_path",
    "title",
    "original_language",
    "original_title",
    "overview",
    "poster_path",
    "media_type",
    "popularity",
    "release_date",
    "video",
    "vote_average",
    "vote_count",
]

GOLD_MOVIES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("title", T.StringType(), False),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
    ]
)

GOLD_MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("genre_id", T.IntegerType(), False),
    ]
)

#: Longest ``original_language`` the gold table accepts, in characters.
MAX_LANGUAGE_LENGTH = 10

# --- movie details ------------------------------------------------------------

ID_NAME = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
LANGUAGE = T.StructType(
    [T.StructField("iso_639_1", T.StringType()), T.StructField("name", T.StringType())]
)

#: A movie-details answer body, as declared for typed reads.
DETAIL = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("belongs_to_collection", T.MapType(T.StringType(), T.StringType())),
        T.StructField("budget", T.LongType()),
        T.StructField("genres", T.ArrayType(ID_NAME)),
        T.StructField("homepage", T.StringType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("origin_country", T.ArrayType(T.StringType())),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("production_companies", T.ArrayType(ID_NAME)),
        T.StructField("release_date", T.StringType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("spoken_languages", T.ArrayType(LANGUAGE)),
        T.StructField("status", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)
DETAIL_FIELDS = [f.name for f in DETAIL.fields]


def detail_with(fields: list[str]) -> T.StructType:
    """The detail schema narrowed to ``fields``: the parser then builds only those values."""
    return T.StructType([f for f in DETAIL.fields if f.name in fields])

# Fixed defaults for missing detail fields; readers of cleaned details rely
# on exactly these values.
DETAIL_TEXT_DEFAULTS = {
    "backdrop_path": "default_backdrop.jpg",
    "overview": "No overview available",
    "poster_path": "default_poster.jpg",
    "homepage": "No homepage",
    "tagline": "No tagline",
    "imdb_id": "tt0000000",
}
DETAIL_NUMERIC_ZERO = ["budget", "popularity", "vote_count", "vote_average", "runtime"]
DETAIL_BOOLEAN_FALSE = ["adult", "video"]
DETAIL_EMPTY_ARRAYS = ["genres", "origin_country", "production_companies", "spoken_languages"]
DETAIL_MAP_COLUMN = "belongs_to_collection"
DETAIL_MAP_KEYS = ["id", "name"]
DETAIL_DATE_COLUMN = "release_date"
DETAIL_DATE_SENTINEL = "1900-01-01"

#: A page of the popular-movies feed: only the fields the feed job reads.
FEED_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [T.StructField("title", T.StringType()), T.StructField("id", T.LongType())]
                )
            ),
        )
    ]
)

# --- registries and raw inputs ------------------------------------------------

NAME_REGISTRY = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)

ID_REGISTRY = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("query", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOADED_MOVIES = T.StructType(
    [T.StructField(f.name, f.dataType) for f in GOLD_MOVIES.fields]
)
LOADED_MOVIE_GENRES = T.StructType(
    [T.StructField(f.name, f.dataType) for f in GOLD_MOVIE_GENRES.fields]
)

#: Declared schema of every input table, by table name.
TABLES = {
    "listing_pages": LISTING_PAGES,
    "name_registry": NAME_REGISTRY,
    "search_responses": SEARCH_RESPONSES,
    "search_bronze": SEARCH_BRONZE,
    "feed_pages": FEED_PAGES,
    "id_registry": ID_REGISTRY,
    "detail_responses": DETAIL_RESPONSES,
    "loaded_movies": LOADED_MOVIES,
    "loaded_movie_genres": LOADED_MOVIE_GENRES,
}
