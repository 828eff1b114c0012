"""A whole scheduled refresh of the catalog and its reports, published at once or not at all."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.merge import upsert_by_key
from marquee.plans.ingest import run_clean_job
from marquee.plans.storage import write_reports
from marquee.session import scratch_path
from marquee.sources.landing import land_documents, quarantine
from marquee.sources.sinks import path_has_content
from marquee.sources.tables import Tables, read_catalog, read_raw_json


@dataclass
class Published:
    """Where the catalog and the reports in force are stored."""

    catalog: str
    reports: str


def published(spark: SparkSession, base_path: str) -> Published | None:
    """What the last complete refresh under ``base_path`` published; None before the first."""
    path = f"{base_path.rstrip('/')}/published"
    if not path_has_content(spark, path):
        return None
    last = spark.read.parquet(path).orderBy(F.desc("published_at"), F.desc("run")).first()
    return Published(last.catalog, last.reports) if last else None


def refresh(responses: DataFrame, catalog: DataFrame, base_path: str) -> DataFrame:
    """Land usable responses, set bad ones aside, clean, merge into ``catalog`` and rebuild the reports.
    Returns the rows that each step took in and gave out.

    Every run writes into a folder of its own below ``base_path``. Its last act is to add one row to the
    table ``published``, which names the catalog and reports in force. If a step fails, its error ends
    the run and everything published before stays in force. Rows are counted while they are written.
    """
    spark, base = responses.sparkSession, base_path.rstrip("/")
    run = uuid.uuid4().hex
    landing, bad, clean_path, catalog_path, reports = (
        f"{base}/runs/{run}/{name}" for name in ("landing", "quarantine", "clean", "catalog", "reports"))

    received, landed, stored = (Observation(name) for name in ("received", "landed", "stored"))
    rows = F.count(F.lit(1)).alias("rows")
    land_documents(responses.observe(received, rows, F.count_if(F.col("http_status") == 200).alias("answered")),
                   landing, landed)
    set_aside = sum(r.responses for r in quarantine(responses, bad).collect())
    cleaned = run_clean_job(read_raw_json(spark, landing), clean_path).counts["released"]
    clean = read_catalog(spark, clean_path)
    upsert_by_key(catalog, clean).observe(stored, rows).write.parquet(catalog_path)
    renewed = read_catalog(spark, catalog_path)
    written = write_reports(renewed, reports).count()

    # The catalog may repeat an id; a clean row has one of its own.
    before, replaced = catalog.groupBy("id").agg(rows) \
        .join(clean.select("id", F.lit(True).alias("renewed")), "id", "left") \
        .agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("renewed")).first()
    lines, after = landed.get["rows"], stored.get["rows"]
    steps = [("land", received.get["rows"], lines), ("quarantine", received.get["answered"], set_aside),
             ("clean", lines, cleaned), ("add", cleaned, cleaned - replaced), ("replace", cleaned, replaced),
             ("publish", before, after), ("report", after, written)]
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"),
                          F.lit(catalog_path).alias("catalog"), F.lit(reports).alias("reports")) \
        .coalesce(1).write.mode("append").parquet(f"{base}/published")
    return spark.createDataFrame(steps, "step string, rows_in bigint, rows_out bigint")


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the catalog from all fetch responses, under a fresh folder."""
    tables = Tables(spark, tables_dir)
    return refresh(tables.responses(), tables.catalog(), scratch_path(spark, "refresh"))
