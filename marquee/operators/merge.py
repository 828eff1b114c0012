"""Keyed merge of new rows into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.operators._util import require_columns


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Every update row, plus every existing row whose key has no update.

    Updates replace existing rows entirely; nothing is deleted. Both sides shuffle once on the
    key for the anti-join; the union itself moves nothing. Applying the same updates twice
    gives the same table.
    """
    require_columns(existing, [key], "key column")
    require_columns(updates, existing.columns, "columns of the existing table")
    updates = updates.select(*existing.columns)
    kept = existing.join(updates.select(key), on=key, how="left_anti")
    return updates.unionByName(kept.select(*existing.columns))
