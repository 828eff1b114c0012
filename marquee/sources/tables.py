"""Readers for the stored tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.json import raw_movie_fields
from marquee.schemas import (
    CLEAN_MOVIE_SCHEMA,
    FETCH_REQUESTS_SCHEMA,
    FETCH_RESPONSES_SCHEMA,
    RAW_JSON_SCHEMA,
    RAW_MOVIE_SCHEMA,
)

CATALOG = "movie_catalog"
RAW = "movie_raw"
REQUESTS = "fetch_requests"
RESPONSES = "fetch_responses"

_SCHEMAS = {
    CATALOG: CLEAN_MOVIE_SCHEMA,
    RAW: RAW_MOVIE_SCHEMA,
    REQUESTS: FETCH_REQUESTS_SCHEMA,
    RESPONSES: FETCH_RESPONSES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table with the declared schema for ``name``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The clean catalog (22 columns) from Parquet."""
    return read_parquet_table(spark, path, CATALOG)


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw movie records stored as Parquet with the raw schema."""
    return read_parquet_table(spark, path, RAW)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw movie records as NDJSON, read permissively with the raw schema.

    A mistyped field reads as NULL, a line that does not parse becomes an all-NULL row, and
    unknown fields and blank lines are ignored.
    """
    return spark.read.schema(RAW_JSON_SCHEMA).option("mode", "PERMISSIVE").json(path) \
        .select(*raw_movie_fields())


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, REQUESTS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, RESPONSES)


class Tables:
    """The four movie tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path(CATALOG))

    def raw(self) -> DataFrame:
        return read_raw_parquet(self.spark, self.path(RAW))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path(REQUESTS))

    def responses(self) -> DataFrame:
        return read_responses(self.spark, self.path(RESPONSES))
