"""Landing fetched movie documents as NDJSON and setting aside bodies that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marquee.functions.json import (
    fits_raw_schema,
    has_members,
    is_blank,
    is_valid_json,
    parsed,
    raw_movie_fields,
    usable_body,
)
from marquee.schemas import RAW_JSON_SCHEMA

EMPTY = "empty"
UNPARSABLE = "unparsable"
NO_FIELDS = "no_fields"
TYPE_MISMATCH = "type_mismatch"


def usable_documents(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable responses as ``(response_id, movie_id, line)``: one line of JSON per document.
    Columns named in ``keep`` are carried after these.

    A valid JSON text keeps its line breaks only as white space between tokens (a raw line
    break inside a string is invalid), so replacing them with spaces gives one line with the
    same parsed value.

    Each body is parsed once, in a projection. As in :func:`quarantined`, the line is exploded from
    a list that is empty for an unusable body: a filter would parse the body for each part of the test.
    """
    ok = responses.filter(F.col("http_status") == 200).withColumn("_v", parsed("body"))
    line = F.when(usable_body("http_status", "body", F.col("_v")),
                  F.regexp_replace(F.col("body"), r"[\r\n]+", " "))
    return ok.select("response_id", "movie_id", *keep, F.explode(F.array_compact(F.array(line))).alias("line")) \
        .select("response_id", "movie_id", "line", *keep)


def write_ndjson(lines: DataFrame, path: str, mode: str = "overwrite",
                 column: str = "line") -> str:
    """Write one text line per row as UTF-8 NDJSON files into ``path``."""
    lines.select(column).write.mode(mode).option("compression", "none").text(path)
    return path


def land_documents(responses: DataFrame, path: str, written: Observation | None = None) -> DataFrame:
    """Write every usable document to ``path`` as NDJSON (replacing earlier content) and return
    the landed rows. Their number is observed as ``rows`` of ``written`` if that is given."""
    docs = usable_documents(responses)
    write_ndjson(docs.observe(written, F.count(F.lit(1)).alias("rows")) if written else docs, path)
    return docs


def parse_documents(docs: DataFrame, column: str = "line",
                    keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Read landed document lines with the raw schema, permissively: a mistyped field is
    NULL. Columns named in ``keep`` (by default ``response_id``) are carried in front."""
    keep = [c for c in keep if c in docs.columns]
    parsed = F.from_json(F.col(column), RAW_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return docs.select(*keep, parsed.alias("_doc")).select(*keep, *raw_movie_fields("_doc"))


def quarantined(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per HTTP-200 response that fails validation, with the first test it fails:
    ``(response_id, movie_id, reason)`` and the columns in ``keep``.

    The reason is exploded from a list that is empty for a good body. A filter on it would be
    pushed beneath the projection with every test inlined into one huge condition.
    """
    ok = responses.filter(F.col("http_status") == 200).withColumn("_v", parsed("body"))
    reason = (F.when(is_blank("body"), F.lit(EMPTY))
              .when(~is_valid_json("body", F.col("_v")), F.lit(UNPARSABLE))
              .when(~has_members("body"), F.lit(NO_FIELDS))
              .when(~fits_raw_schema("_v"), F.lit(TYPE_MISMATCH)))
    return ok.select("response_id", "movie_id", *keep,
                     F.explode(F.array_compact(F.array(reason))).alias("reason")) \
        .select("response_id", "movie_id", "reason", *keep)


def quarantine(responses: DataFrame, path: str) -> DataFrame:
    """Write the quarantined responses with their reason and body to ``path`` (Parquet, replacing
    earlier content) and return the per-reason counts."""
    quarantined(responses, ("body",)).write.mode("overwrite").parquet(path)
    spark = responses.sparkSession
    return spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("responses"))
