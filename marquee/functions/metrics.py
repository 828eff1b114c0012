"""Per-movie financial measures and the franchise/standalone type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.rounding import round_half_up

FRANCHISE = "Franchise"
STANDALONE = "Standalone"


def profit_col(revenue: str = "revenue_musd", budget: str = "budget_musd") -> Column:
    """Revenue minus budget, rounded half up to 2 places; NULL if either is NULL."""
    return round_half_up(F.col(revenue) - F.col(budget), 2)


def roi_col(revenue: str = "revenue_musd", budget: str = "budget_musd") -> Column:
    """Return on investment as a gross multiple (1 is break-even), rounded half up to 2 places.

    NULL unless the budget is above 0 and the revenue is known.
    """
    b = F.col(budget)
    return F.when(b > 0, round_half_up(F.col(revenue) / b, 2))


def movie_type_col(collection: str = "belongs_to_collection") -> Column:
    """'Franchise' when the movie belongs to a collection (even one named ''), else 'Standalone'."""
    return F.when(F.col(collection).isNotNull(), F.lit(FRANCHISE)).otherwise(F.lit(STANDALONE))
