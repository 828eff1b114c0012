"""Which fields and kinds of values JSON documents hold, at every depth."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RAW_MOVIE_SCHEMA

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
         int: "integer", float: "decimal"}


def value_kinds(document: str) -> set[tuple[str, str]]:
    """Path and kind of every value inside a JSON document. Members are joined by '.', and '[]' stands
    for an item of a list. A number is an integer if it is written without fraction and exponent."""
    found, waiting = set(), [(None, json.loads(document, parse_int=lambda digits: 0))]
    while waiting:
        path, value = waiting.pop()
        inner = []
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path or ''}[]", v) for v in value]
        found.update((p, KINDS[type(v)]) for p, v in inner)
        waiting += inner
    return found


def declared_paths(kind: T.DataType = RAW_MOVIE_SCHEMA, path: str = "") -> Iterator[str]:
    """The paths of all fields and list items of a schema."""
    if isinstance(kind, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind]
    else:
        inner = [(f"{path}[]", kind.elementType)] if isinstance(kind, T.ArrayType) else []
    for name, of_kind in inner:
        yield name
        yield from declared_paths(of_kind, name)


def inventory(documents: DataFrame) -> DataFrame:
    """One row per path and kind of value in the documents (``line``, ``fetched_at``): how many of them
    have it, when it was first and last seen, and whether the raw movie schema declares the path.

    Documents are counted batch by batch, so a task passes on a few rows for each path.
    """
    names = ["path", "json_type", "responses", "first_seen", "last_seen"]

    def run(batches):
        for batch in batches:
            found: dict[tuple[str, str], tuple[int, int, int]] = {}
            for line, time in zip(*batch.columns):
                seen = time.as_py()
                for kind in value_kinds(line.as_py()):
                    n, first, last = found.get(kind, (0, seen, seen))
                    found[kind] = n + 1, min(first, seen), max(last, seen)
            rows = [(path.encode(errors="replace").decode(), kind, *seen) for (path, kind), seen in found.items()]
            columns = list(zip(*rows)) or [()] * len(names)
            types = [pa.string()] * 2 + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    counted = documents.select("line", F.unix_micros("fetched_at").alias("time")) \
        .mapInArrow(run, "path string, json_type string, responses long, first_seen long, last_seen long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("responses").alias("responses"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen")) \
        .withColumn("declared", F.col("path").isin(*declared_paths()))
