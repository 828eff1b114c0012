"""Ingest jobs: raw records to the clean catalog, and keyed merges into the catalog."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import join_field
from marquee.operators.cleaning import clean_movies as clean_records
from marquee.operators.cleaning import new_stage_counts
from marquee.schemas import CLEAN_COLUMNS
from marquee.session import scratch_path
from marquee.sources.sinks import KeyedTable
from marquee.sources.tables import Tables, read_catalog

log = logging.getLogger(__name__)


@dataclass
class CleanResult:
    """Where a cleaning run wrote the catalog and how many rows each stage kept."""

    path: str
    counts: dict[str, int] = field(default_factory=dict)


def run_clean_job(raw: DataFrame, output_path: str) -> CleanResult:
    """Clean ``raw`` records and write the 22-column catalog to ``output_path`` as Parquet,
    replacing earlier output. Stage counts are observed during the single write pass."""
    counts = new_stage_counts()
    clean = clean_records(raw, counts=counts)
    clean.write.mode("overwrite").parquet(output_path)
    result = CleanResult(output_path, counts.as_dict())
    log.info("cleaned movies into %s: %s", output_path, result.counts)
    return result


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed raw records into the catalog and read the written table back."""
    raw = Tables(spark, tables_dir).raw()
    result = run_clean_job(raw, scratch_path(spark, "clean_movies"))
    return read_catalog(spark, result.path)


def struct_field_names(raw: DataFrame) -> DataFrame:
    """Per raw record with an id: genre and company names joined by '|'; NULL lists stay
    NULL."""
    return raw.filter(F.col("id").isNotNull()).select(
        "id",
        join_field("genres", "name", "|", null_as_empty=False).alias("genre_names"),
        join_field("production_companies", "name", "|", null_as_empty=False)
        .alias("company_names"))


def join_struct_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and company names of every raw record, keeping NULL lists NULL."""
    return struct_field_names(Tables(spark, tables_dir).raw())


JOIN_STRUCT_FIELD_SQL = """
SELECT id,
  CASE WHEN genres IS NULL THEN NULL ELSE array_to_string(
    list_filter(list_transform(genres, lambda g: g.name), lambda n: n IS NOT NULL), '|') END
    AS genre_names,
  CASE WHEN production_companies IS NULL THEN NULL ELSE array_to_string(
    list_filter(list_transform(production_companies, lambda g: g.name),
                lambda n: n IS NOT NULL), '|') END AS company_names
FROM movie_raw WHERE id IS NOT NULL
"""


def merge_clean_into(table: KeyedTable, raw: DataFrame) -> None:
    """Clean ``raw`` and merge the survivors into ``table`` keyed by id."""
    table.merge(clean_records(raw).select(*CLEAN_COLUMNS))


def upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly cleaned raw records into a copy of the catalog, keyed by movie id."""
    tables = Tables(spark, tables_dir)
    table = KeyedTable(spark, scratch_path(spark, "catalog"))
    table.replace(tables.catalog())
    merge_clean_into(table, tables.raw())
    return table.read()
