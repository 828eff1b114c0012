"""Streaming jobs over fetch responses: continuous landing and catalog upkeep.

Both jobs use ``foreachBatch``. Spark records each batch's input in its checkpoint before running it
and marks it done after; a batch interrupted by a failure is replayed with the same input. Landing
then rewrites the same epoch folder, and the catalog merge keeps the newest record of each movie, so
nothing is lost or applied twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import cleaned_records
from marquee.schemas import CLEAN_COLUMNS, CLEAN_MOVIE_SCHEMA, FETCH_RESPONSES_SCHEMA
from marquee.sources.landing import parse_documents, usable_documents, write_ndjson
from marquee.sources.sinks import KeyedTable, is_directory

STATE_COLUMNS = ["id", "fetched_at", "response_id", *CLEAN_COLUMNS[1:], "passes"]


def read_response_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch responses from Parquet as a stream: every file that appears in a folder, or one
    file (then its folder is watched for that name only)."""
    reader = spark.readStream.schema(FETCH_RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or ".")
    return reader.parquet(path)


def _batch_folder(base: str, epoch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={epoch_id:010d}"


def landing_batch_writer(landing_path: str):
    """foreachBatch function: land one batch's usable documents.

    Writes the NDJSON lines under ``lines/batch=<epoch>`` and the keyed rows under
    ``index/batch=<epoch>``; both are replaced if the epoch runs again.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        docs = usable_documents(batch).persist()
        try:
            docs.write.mode("overwrite").parquet(_batch_folder(f"{landing_path}/index", epoch_id))
            write_ndjson(docs, _batch_folder(f"{landing_path}/lines", epoch_id))
        finally:
            docs.unpersist()
    return land


def start_landing(responses: DataFrame, landing_path: str, checkpoint_path: str,
                  available_now: bool = True, processing_time: str | None = None
                  ) -> StreamingQuery:
    """Start landing usable documents from a response stream. Late rows are landed like any
    other: landing keeps every usable response, so no watermark drops anything."""
    writer = (responses.writeStream.foreachBatch(landing_batch_writer(landing_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now and not processing_time \
        else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Every landed document as ``(response_id, movie_id, line)``."""
    return spark.read.parquet(f"{landing_path}/index").select("response_id", "movie_id", "line")


def newest_records(batch: DataFrame) -> DataFrame:
    """Per movie id (the record's own id), the usable response with the greatest
    ``(fetched_at, response_id)``, cleaned, with ``passes`` telling whether it makes a catalog
    row."""
    docs = usable_documents(batch, keep=("fetched_at",))
    parsed = parse_documents(docs, keep=("response_id", "fetched_at"))
    cleaned = cleaned_records(parsed.filter(F.col("id").isNotNull()),
                              keep=["response_id", "fetched_at"])
    return newest_per_id(cleaned.select(*STATE_COLUMNS))


def newest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the greatest ``(fetched_at, response_id)``. Idempotent
    and order-free, so merging a batch twice or out of order gives the same state."""
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "id"])
    return (rows.groupBy("id")
            .agg(F.max_by(payload, F.struct("fetched_at", "response_id")).alias("_r"))
            .select("id", "_r.*"))


def upkeep_rows(catalog: DataFrame) -> DataFrame:
    """The catalog before any fetch as rows of the upkeep table: ``base`` is a movie's original row and
    ``newest`` its newest fetched record, each without the id."""
    base = F.struct(*[F.col(c).cast(CLEAN_MOVIE_SCHEMA[c].dataType).alias(c) for c in CLEAN_COLUMNS[1:]])
    newest = ", ".join(f"`{c}`: {_kind(c)}" for c in STATE_COLUMNS[1:])
    return catalog.select("id", base.alias("base"),
                          F.lit(None).cast(f"struct<{newest}>").alias("newest"))


def _kind(column: str) -> str:
    own = {"fetched_at": "timestamp", "response_id": "bigint", "passes": "boolean"}
    return own.get(column) or CLEAN_MOVIE_SCHEMA[column].dataType.simpleString()


def keep_newest(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of the upkeep table with the records of ``fresh`` that are newer than theirs."""
    def age(record: str) -> Column:
        return F.struct(f"{record}.fetched_at", f"{record}.response_id")

    records = fresh.select("id", F.struct(*STATE_COLUMNS[1:]).alias("fresh"))
    newer = F.col("newest").isNull() | (F.col("fresh").isNotNull() & (age("fresh") > age("newest")))
    return current.join(records, "id", "full_outer") \
        .select("id", "base", F.when(newer, F.col("fresh")).otherwise(F.col("newest")).alias("newest"))


def catalog_view(upkeep: DataFrame) -> DataFrame:
    """The live catalog: a movie's newest record where that makes a catalog row, else its base row."""
    newest = F.struct(*[F.col(f"newest.{c}").alias(c) for c in CLEAN_COLUMNS[1:]])
    row = F.when(F.col("newest.passes"), newest).otherwise(F.col("base"))
    return upkeep.select("id", row.alias("row")).filter("row IS NOT NULL").select("id", "row.*")


def upsert_batch_writer(upkeep: KeyedTable):
    """foreachBatch function: merge one batch's newest records into their buckets of the upkeep table.

    The merge is named after the query and the epoch, so a batch that was cut off is completed when it
    runs again. Merging a batch twice changes nothing, as only newer records replace others.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        upkeep.merge(newest_records(batch), f"{query}-{epoch_id}", keep_newest)
    return merge


def start_catalog_upkeep(responses: DataFrame, base_catalog_path: str, work_path: str,
                         checkpoint_path: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start keeping a catalog current from a response stream.

    ``base_catalog_path`` is the catalog before any fetch (never modified). It is copied once into a
    table under ``work_path``, into which every batch is merged; a later start goes on with that table.
    """
    spark = responses.sparkSession
    upkeep = KeyedTable(spark, f"{work_path}/upkeep")
    if not upkeep.exists():
        upkeep.replace(upkeep_rows(spark.read.parquet(base_catalog_path)))
    writer = (responses.writeStream.foreachBatch(upsert_batch_writer(upkeep))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now and not processing_time \
        else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def current_catalog(spark: SparkSession, work_path: str) -> DataFrame:
    """The live catalog as of the last finished batch."""
    return catalog_view(KeyedTable(spark, f"{work_path}/upkeep").read())


def stream_land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land usable fetch bodies from the response stream until it is drained, then return
    everything landed."""
    from marquee.session import scratch_path
    from marquee.sources.tables import RESPONSES, table_path

    landing = scratch_path(spark, "stream-landing")
    checkpoint = scratch_path(spark, "stream-landing-checkpoint")
    query = start_landing(read_response_stream(spark, table_path(tables_dir, RESPONSES)),
                          landing, checkpoint)
    query.awaitTermination()
    return read_landed(spark, landing)


def stream_upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a catalog current from the response stream until it is drained, then return the
    whole catalog."""
    from marquee.session import scratch_path
    from marquee.sources.tables import CATALOG, RESPONSES, table_path

    work = scratch_path(spark, "stream-catalog")
    checkpoint = scratch_path(spark, "stream-catalog-checkpoint")
    base = table_path(tables_dir, CATALOG)
    query = start_catalog_upkeep(read_response_stream(spark, table_path(tables_dir, RESPONSES)),
                                 base, work, checkpoint)
    query.awaitTermination()
    return current_catalog(spark, work)
