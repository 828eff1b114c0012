"""Column expressions shared by the operators. All are built from Spark's own functions."""

from marquee.functions.rounding import (
    exact_mean_rounded,
    exact_sum_rounded,
    round_half_up,
    round_stored_half_up,
)
from marquee.functions.metrics import movie_type_col, profit_col, roi_col
from marquee.functions.text import has_term, join_field, lower_or_empty

__all__ = [
    "exact_mean_rounded",
    "exact_sum_rounded",
    "has_term",
    "join_field",
    "lower_or_empty",
    "movie_type_col",
    "profit_col",
    "roi_col",
    "round_half_up",
    "round_stored_half_up",
]
