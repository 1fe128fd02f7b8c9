"""Scalar and aggregate column expressions.

Undefined arithmetic (division by zero, a null operand) yields NULL everywhere, never an
error or an infinity, so downstream sums can skip it explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is zero."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def zero_pad(c: ColumnOrName, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; values already that long stay unchanged."""
    c = _c(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def collapse_spaces(c: ColumnOrName) -> Column:
    """Replace every run of two or more whitespace characters by one space; no trimming."""
    return F.regexp_replace(_c(c), r"\s{2,}", " ")


def is_zone_key(c: ColumnOrName) -> Column:
    """True when the value is exactly twelve ASCII digits (state, county, tract, group)."""
    return F.coalesce(_c(c).rlike(r"^[0-9]{12}\z"), F.lit(False))


def parent_key(c: ColumnOrName, width: int = 5) -> Column:
    """The county key of a zone key: its first ``width`` characters."""
    return F.substring(_c(c), 1, width)


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL as soon as one term is NULL (partial-aggregation friendly)."""
    c = _c(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def lenient_sum(c: ColumnOrName, empty: object = None) -> Column:
    """Sum of the non-null, non-NaN terms; ``empty`` when no such term exists."""
    c = _c(c)
    s = F.sum(F.nanvl(c.cast("double"), F.lit(None).cast("double")))
    return s if empty is None else F.coalesce(s, F.lit(empty).cast("double"))
