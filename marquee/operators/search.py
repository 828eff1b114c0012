"""Movie search: every condition given must hold; Spark merges them into one filter."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import has_term
from marquee.operators._util import require_columns


def filter_movies(df: DataFrame, *, genres: Iterable[str] = (), actors: Iterable[str] = (),
                  director: str | None = None, where: Mapping[str, Any] | None = None,
                  predicates: Mapping[str, Callable[[Column], Column]] | None = None,
                  sort_by: str | None = None, ascending: bool = True) -> DataFrame:
    """Movies that meet all conditions, or all movies without any.

    ``genres`` and ``actors`` are terms that must all occur in the genres and in the cast,
    ``director`` one that occurs in the director column, each as a literal substring whatever the
    case; NULL columns hold no text. ``where`` asks for equal values (None matches nothing) and
    ``predicates`` for conditions that the caller builds from a column, such as a range.
    ``sort_by`` keeps Spark's order of NULLs; :mod:`marquee.operators.ranking` numbers rows and
    breaks ties.
    """
    terms = [("genres", t) for t in genres or ()] + [("cast", t) for t in actors or ()]
    terms += [("director", director)] if director else []
    equal, built = dict(where or {}), dict(predicates or {})
    require_columns(df, [*(c for c, _ in terms), *equal, *built], "columns for search")
    require_columns(df, [sort_by] if sort_by else [], "sort column")
    if wrong := [c for c, make in built.items() if not callable(make)]:
        raise ValueError(f"predicates for {wrong} are not callable")

    for column, term in terms:
        df = df.where(has_term(column, term))
    for column, value in equal.items():
        df = df.where(F.lit(False) if value is None else F.col(column) == value)
    for column, make in built.items():
        df = df.where(make(F.col(column)))
    return df.orderBy(F.col(sort_by), ascending=ascending) if sort_by else df
