"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

#: A join side of at most this many narrow rows (keys and a few numbers, some 40 MB) may be
#: broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
#: The same for the items of its lists, some 20 bytes each.
BROADCAST_ITEMS = 4_000_000

#: The most that an Arrow batch holds of a table with texts.
BATCH_BYTES = 8_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let an Arrow batch hold BATCH_BYTES at most, unless the session sets a limit itself. A Python
    worker and its executor hold a batch several times over, and texts can be long."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_side(df: DataFrame, lists: str | None = None) -> DataFrame:
    """A checkpointed side of narrow rows, marked for broadcast only within BROADCAST_ROWS, and for
    the list column ``lists`` (of numbers) also within BROADCAST_ITEMS; beyond that Spark plans a
    shuffled join. The result of the join is the same."""
    items = F.sum(F.size(lists)) if lists else F.lit(0)
    rows, held = df.agg(F.count("*"), F.coalesce(items, F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and held <= BROADCAST_ITEMS else df


def pieces(batch: pa.RecordBatch, column: str, limit: int = 4_000_000) -> Iterator[slice]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of ``column`` each, so that
    a batch of long texts needs no more memory than one of short texts."""
    values = batch.column(column)
    sizes = pa.compute.fill_null(pa.compute.binary_length(values), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield slice(start, row)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
