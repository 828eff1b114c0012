"""Cleaning raw movie records into the 22-column catalog.

The steps are narrow projections and filters except one: choosing one survivor per movie id.
That choice is an aggregation (``max_by`` on a preference key), so each map task keeps only its
best row per id before the shuffle. A title fetched thousands of times therefore sends one row
per task, not thousands, to its reducer. Cleaning runs before the shuffle, so only the flat clean
columns move, never the nested credits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marquee.functions.text import join_field
from marquee.operators._util import require_columns
from marquee.schemas import CLEAN_COLUMNS, RAW_FIELDS, UNUSED_RAW_FIELDS

# Text values that stand for "no text" in overview and tagline.
PLACEHOLDERS = ("", "No Data")
RELEASED = "Released"
DIRECTOR_JOB = "Director"
# Working columns of the completeness check: the 22 clean columns plus these raw ones.
EXTRA_WORKING = ("budget", "revenue", "credits", "status")
MIN_FILLED = 10


def drop_columns(df: DataFrame, columns: Sequence[str] = UNUSED_RAW_FIELDS) -> DataFrame:
    """Drop the named columns that exist; unknown names are ignored."""
    if isinstance(columns, str):
        raise TypeError("columns must be a sequence of names, not one string")
    return df.drop(*[c for c in columns if c in df.columns])


def millions(dollars: Column) -> Column:
    """Whole dollars to millions, rounded half up to 2 places in decimal: 1,005,000 is 1.01."""
    return F.round(dollars.cast("decimal(20,0)") / F.lit(1_000_000), 2).cast("double")


def positive_or_null(c: Column) -> Column:
    return F.when(c > 0, c)


def without_placeholder(c: Column, tokens: Sequence[str] = PLACEHOLDERS) -> Column:
    """NULL for exact placeholder text (no trimming, case-sensitive)."""
    return F.when(~c.isin(*tokens), c)


def director_names(crew: Column) -> Column:
    """Names of crew members whose job is exactly 'Director', joined by ', ' in list order."""
    directors = F.filter(crew, lambda m: m.getField("job") == F.lit(DIRECTOR_JOB))
    return F.coalesce(F.array_join(directors.getField("name"), ", "), F.lit(""))


def list_size(arr: Column) -> Column:
    """Number of list entries; -1 when the list (or its parent struct) is NULL."""
    return F.coalesce(F.array_size(arr), F.lit(-1)).cast("int")


def clean_projection() -> dict[str, Column]:
    """Expressions for the 22 clean columns over a raw record."""
    credits = F.col("credits")
    cast, crew = credits.getField("cast"), credits.getField("crew")
    return {
        "id": F.col("id"),
        "title": F.col("title"),
        "tagline": without_placeholder(F.col("tagline")),
        "release_date": F.col("release_date").try_cast("date"),
        "genres": join_field("genres", "name", "|"),
        "belongs_to_collection": F.col("belongs_to_collection").getField("name"),
        "original_language": F.col("original_language"),
        "budget_musd": positive_or_null(millions(F.col("budget"))),
        "revenue_musd": positive_or_null(millions(F.col("revenue"))),
        "production_companies": join_field("production_companies", "name", "|"),
        "production_countries": join_field("production_countries", "name", "|"),
        "vote_count": F.col("vote_count").cast("long"),
        "vote_average": F.col("vote_average").cast("double"),
        "popularity": F.col("popularity").cast("double"),
        "runtime": positive_or_null(F.col("runtime").cast("double")),
        "overview": without_placeholder(F.col("overview")),
        "spoken_languages": join_field("spoken_languages", "english_name", "|"),
        "poster_path": F.col("poster_path"),
        "cast": join_field(cast, "name", ", "),
        "cast_size": list_size(cast),
        "director": director_names(crew),
        "crew_size": list_size(crew),
    }


def count_filled(columns: Sequence[Column]) -> Column:
    return sum((c.isNotNull().cast("int") for c in columns), F.lit(0))


def survivor_preference(raw_fields: Sequence[str] = RAW_FIELDS) -> Column:
    """Which copy of a movie to keep: titled, then exactly 'Released', then the most non-NULL
    top-level fields, then the most votes, then the highest popularity (NaN as unknown)."""
    pop = F.col("popularity")
    return F.struct(
        F.col("title").isNotNull().alias("titled"),
        (F.col("status") == F.lit(RELEASED)).alias("released"),
        count_filled([F.col(f) for f in raw_fields]).alias("filled"),
        F.col("vote_count").alias("votes"),
        F.when(~F.isnan(pop), pop).alias("popularity"),
    )


def cleaned_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each raw record cleaned on its own: the ``keep`` columns, the 22 clean columns and
    ``passes``, true when the record would be kept as a catalog row (titled, exactly
    'Released', at least ``MIN_FILLED`` working columns filled)."""
    clean = clean_projection()
    working = [clean[c] for c in CLEAN_COLUMNS] + [F.col(c) for c in EXTRA_WORKING]
    passes = (F.col("title").isNotNull() & (F.col("status") == F.lit(RELEASED))
              & (count_filled(working) >= MIN_FILLED))
    return raw.select(*keep, *[expr.alias(name) for name, expr in clean.items()],
                      F.coalesce(passes, F.lit(False)).alias("passes"))


@dataclass
class StageCounts:
    """Row counts observed while a cleaning plan runs (filled once an action completes)."""

    loaded: Observation
    identified: Observation
    released: Observation

    def as_dict(self) -> dict[str, int]:
        return {name: int(obs.get["rows"]) for name, obs in
                (("loaded", self.loaded), ("identified", self.identified),
                 ("released", self.released))}


def clean_movies(raw: DataFrame, min_filled: int = MIN_FILLED,
                 counts: StageCounts | None = None) -> DataFrame:
    """Raw movie records to the clean catalog: one row per released movie id.

    Steps: drop unused fields; derive the clean columns; keep one survivor per id (see
    :func:`survivor_preference`, then a content hash so the choice is deterministic); keep
    survivors with an id and a title; keep rows with at least ``min_filled`` non-NULL working
    columns; keep status exactly 'Released'. When ``counts`` is given, the row counts after
    loading, after the id/title check and after the status filter are observed in the same
    pass that computes the result.
    """
    require_columns(raw, ["id", "title", "status"], "raw movie fields")
    if counts is not None:
        raw = raw.observe(counts.loaded, F.count(F.lit(1)).alias("rows"))
    present = [f for f in RAW_FIELDS if f in raw.columns]
    preference = survivor_preference(present)
    trimmed = drop_columns(raw.withColumn("_pref", preference))
    clean = clean_projection()
    working = [clean[c] for c in CLEAN_COLUMNS] + [F.col(c) for c in EXTRA_WORKING]
    rows = trimmed.filter(F.col("id").isNotNull()).select(
        F.col("_pref"),
        *[expr.alias(name) for name, expr in clean.items()],
        F.col("status"),
        count_filled(working).alias("_filled"),
    )
    payload = [*CLEAN_COLUMNS, "status", "_filled"]
    order = F.struct(F.col("_pref"), F.xxhash64(*[F.col(c) for c in payload]).alias("tie"))
    best = (rows.groupBy("id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in payload if c != "id"]), order)
                 .alias("_row"))
            .select("id", "_row.*"))
    identified = best.filter(F.col("title").isNotNull())
    if counts is not None:
        identified = identified.observe(counts.identified, F.count(F.lit(1)).alias("rows"))
    complete = identified.filter(F.col("_filled") >= min_filled)
    released = complete.filter(F.col("status") == F.lit(RELEASED))
    if counts is not None:
        released = released.observe(counts.released, F.count(F.lit(1)).alias("rows"))
    return released.select(*CLEAN_COLUMNS)


def new_stage_counts() -> StageCounts:
    return StageCounts(Observation("loaded"), Observation("identified"),
                       Observation("released"))
