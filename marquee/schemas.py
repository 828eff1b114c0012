"""Declared schemas of the raw movie record and the clean catalog.

Schemas are fixed and declared, never inferred: a mistyped JSON field then reads as NULL instead
of widening a column for every row.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COLLECTION = _struct(("backdrop_path", S), ("id", L), ("name", S), ("poster_path", S))

CAST_MEMBER = _struct(
    ("adult", B), ("cast_id", L), ("character", S), ("credit_id", S), ("gender", L), ("id", L),
    ("known_for_department", S), ("name", S), ("order", L), ("original_name", S),
    ("popularity", D), ("profile_path", S),
)

CREW_MEMBER = _struct(
    ("adult", B), ("credit_id", S), ("department", S), ("gender", L), ("id", L), ("job", S),
    ("known_for_department", S), ("name", S), ("original_name", S), ("popularity", D),
    ("profile_path", S),
)

CREDITS = _struct(("cast", T.ArrayType(CAST_MEMBER)), ("crew", T.ArrayType(CREW_MEMBER)))

# The 27 top-level fields of a movie record as the service returns it, in declared order.
RAW_MOVIE_SCHEMA = _struct(
    ("adult", B),
    ("backdrop_path", S),
    ("belongs_to_collection", COLLECTION),
    ("budget", L),
    ("credits", CREDITS),
    ("genres", T.ArrayType(_struct(("id", L), ("name", S)))),
    ("homepage", S),
    ("id", L),
    ("imdb_id", S),
    ("origin_country", T.ArrayType(S)),
    ("original_language", S),
    ("original_title", S),
    ("overview", S),
    ("popularity", D),
    ("poster_path", S),
    ("production_companies", T.ArrayType(
        _struct(("id", L), ("logo_path", S), ("name", S), ("origin_country", S)))),
    ("production_countries", T.ArrayType(_struct(("iso_3166_1", S), ("name", S)))),
    ("release_date", S),
    ("revenue", L),
    ("runtime", L),
    ("spoken_languages", T.ArrayType(
        _struct(("english_name", S), ("iso_639_1", S), ("name", S)))),
    ("status", S),
    ("tagline", S),
    ("title", S),
    ("video", B),
    ("vote_average", D),
    ("vote_count", L),
)

RAW_FIELDS: list[str] = RAW_MOVIE_SCHEMA.fieldNames()

# The same record as it is read from JSON: text fields are variants, which still tell text from
# numbers and booleans. A string field would take those as text.
RAW_JSON_SCHEMA = _struct(*[(f.name, T.VariantType() if f.dataType == S else f.dataType)
                            for f in RAW_MOVIE_SCHEMA])

# The clean catalog: one row per released movie, 22 columns in this order.
CLEAN_MOVIE_SCHEMA = _struct(
    ("id", L),
    ("title", S),
    ("tagline", S),
    ("release_date", T.DateType()),
    ("genres", S),
    ("belongs_to_collection", S),
    ("original_language", S),
    ("budget_musd", D),
    ("revenue_musd", D),
    ("production_companies", S),
    ("production_countries", S),
    ("vote_count", L),
    ("vote_average", D),
    ("popularity", D),
    ("runtime", D),
    ("overview", S),
    ("spoken_languages", S),
    ("poster_path", S),
    ("cast", S),
    ("cast_size", T.IntegerType()),
    ("director", S),
    ("crew_size", T.IntegerType()),
)

CLEAN_COLUMNS: list[str] = CLEAN_MOVIE_SCHEMA.fieldNames()

# The catalog plus the three derived columns that analysis adds.
PREPARED_COLUMNS: list[str] = CLEAN_COLUMNS + ["profit", "roi", "movie_type"]

# Fields the cleaning step drops because no report uses them.
UNUSED_RAW_FIELDS: tuple[str, ...] = (
    "adult", "backdrop_path", "origin_country", "original_title", "imdb_id", "video", "homepage",
)

FETCH_REQUESTS_SCHEMA = _struct(
    ("request_id", L), ("run_id", L), ("movie_id", L), ("requested_at", T.TimestampType()),
)

FETCH_RESPONSES_SCHEMA = _struct(
    ("response_id", L), ("request_id", L), ("movie_id", L), ("attempt", T.IntegerType()),
    ("http_status", T.IntegerType()), ("error", S), ("fetched_at", T.TimestampType()),
    ("body", S),
)
