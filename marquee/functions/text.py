"""String expressions over the catalog's joined-name columns and nested lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_field(array_col: Column | str, field: str, sep: str = "|",
               null_as_empty: bool = True) -> Column:
    """Join one field of an array of structs with ``sep``, in list order with repeats kept.

    NULL items and NULL field values are skipped. A NULL list gives ``''`` when
    ``null_as_empty`` is true and stays NULL otherwise; an empty list gives ``''``. The field is
    read with a path (``arr.field``) rather than a lambda so Parquet can prune nested columns.
    """
    arr = _col(array_col)
    joined = F.array_join(arr.getField(field), sep)
    if null_as_empty:
        return F.coalesce(joined, F.lit(""))
    return joined


def distinct_names(c: Column | str, separator: str) -> Column:
    """The distinct names of a joined-name column, exactly as written; empty ones are skipped."""
    return F.array_remove(F.array_distinct(F.split(_col(c), re.escape(separator), -1)), "")


def lower_or_empty(c: Column | str) -> Column:
    """Lower-cased text with NULL read as ``''``."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def has_term(c: Column | str, term: str) -> Column:
    """Whether ``term`` occurs in the text as it is written, upper and lower case aside."""
    if not isinstance(term, str):
        raise ValueError("search terms must be strings")
    return F.contains(lower_or_empty(c), F.lit(term.lower()))
