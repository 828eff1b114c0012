"""Argument checks shared by the verbs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "columns") -> None:
    """Raise one ValueError naming every column that is missing from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"missing {what}: {missing}")
