"""DuckDB SQL fragments used by the reports' reference SQL.

They state, in SQL, the same rounding rules the Spark expressions use, so the reference SQL can be
compared value for value.
"""

from __future__ import annotations


def round2_exact(x: str) -> str:
    """Half away from zero on the exact binary value of the double ``x`` (2 places)."""
    a = f"abs({x})"
    p = f"({a} * 100.0)"
    big = f"({a} * 134217729.0)"
    hi = f"({big} - ({big} - {a}))"
    lo = f"({a} - {hi})"
    err = f"(({hi} * 100.0 - {p}) + {lo} * 100.0)"
    n0 = f"floor({p} + 0.5)"
    n = (f"(CASE WHEN (({p} - ({n0} - 0.5)) + {err}) < 0 THEN {n0} - 1 "
         f"WHEN (({p} - ({n0} + 0.5)) + {err}) >= 0 THEN {n0} + 1 ELSE {n0} END)")
    return f"(CASE WHEN {x} < 0 THEN -{n} ELSE {n} END / 100.0)"


def is_nan(x: str) -> str:
    """NaN test that also catches NaN payloads DuckDB's isnan() misses when read from Parquet."""
    return f"(lower(({x})::VARCHAR) LIKE '%nan%')"


def not_nan(x: str) -> str:
    return f"(NOT {is_nan(x)})"


def stored_micros(x: str) -> str:
    """A stored double as an integer count of millionths of the decimal it prints as."""
    return (f"round((CASE WHEN {not_nan(x)} THEN {x} END)::VARCHAR::DECIMAL(28,6) * 1000000)"
            f"::HUGEINT")


def representation_error(x: str) -> str:
    """(x - printed decimal) * 1e6 by an error-free product; its sign settles exact ties."""
    v = f"(CASE WHEN {not_nan(x)} THEN {x} END)"
    p = f"({v} * 1000000.0)"
    big = f"({v} * 134217729.0)"
    hi = f"({big} - ({big} - {v}))"
    lo = f"({v} - {hi})"
    err = f"(({hi} * 1000000.0 - {p}) + {lo} * 1000000.0)"
    printed = f"({stored_micros(x)})::DOUBLE"
    return f"(({p} - {printed}) + {err})"


def _settled(units: str, tie: str, s: str, drift: str) -> str:
    below = f"((CASE WHEN {s} < 0 THEN -{drift} ELSE {drift} END) < 0)"
    return f"(CASE WHEN {tie} AND {below} THEN {units} - 1 ELSE {units} END)"


def exact_sum2(x: str) -> str:
    """Exact sum of the doubles, half up to 2 places; NULL when none."""
    s = f"sum({stored_micros(x)})"
    drift = f"sum({representation_error(x)})"
    units = f"((abs({s}) + 5000) // 10000)"
    tie = f"(abs({s}) % 10000 = 5000)"
    settled = _settled(units, tie, s, drift)
    return (f"(CASE WHEN {s} IS NULL THEN NULL WHEN {s} < 0 THEN -{settled}::DOUBLE / 100 "
            f"ELSE {settled}::DOUBLE / 100 END)")


def exact_mean2(x: str) -> str:
    """Exact mean of the doubles, half up to 2 places; NULL when none."""
    s = f"sum({stored_micros(x)})"
    n = f"count({stored_micros(x)})"
    drift = f"sum({representation_error(x)})"
    num = f"(2 * abs({s}) + {n} * 10000)"
    den = f"(2 * {n} * 10000)"
    units = f"({num} // {den})"
    tie = f"({num} % {den} = 0)"
    settled = _settled(units, tie, s, drift)
    return (f"(CASE WHEN {n} = 0 THEN NULL WHEN {s} < 0 THEN -{settled}::DOUBLE / 100 "
            f"ELSE {settled}::DOUBLE / 100 END)")


def printed_mean2(x: str) -> str:
    """Exact mean of the decimals that the values print as, half up to 2 places; NULL when none."""
    s, n = f"sum({stored_micros(x)})", f"count({stored_micros(x)})"
    units = f"((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000))"
    return f"(CASE WHEN {n} > 0 THEN sign({s}) * {units}::DOUBLE / 100 END)"


def printed_sum2(x: str) -> str:
    """Exact sum of the decimals that the values print as, half up to 2 places; NULL when none."""
    s = f"sum({stored_micros(x)})"
    return f"(sign({s}) * ((abs({s}) + 5000) // 10000)::DOUBLE / 100)"


def stored_round2(x: str) -> str:
    """A stored value rounded half up to 2 places on its exact binary value."""
    return round2_exact(x)


def roi(rev: str = "revenue_musd", bud: str = "budget_musd") -> str:
    return f"(CASE WHEN {bud} > 0 THEN {round2_exact(f'({rev} / {bud})')} END)"


def profit(rev: str = "revenue_musd", bud: str = "budget_musd") -> str:
    return round2_exact(f"({rev} - {bud})")


def movie_type(col: str = "belongs_to_collection") -> str:
    return f"(CASE WHEN {col} IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END)"


def lower_median(x: str) -> str:
    """The lower median: the value at position ceil(n/2) in ascending order."""
    return f"quantile_disc({x}, 0.5)"
