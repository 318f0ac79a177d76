"""Exact integer means and rounded ratios.

Report shares are decimal quantities rounded to one decimal with halves away from zero (1 of 16
is 6.3). Computing them in doubles rounds some ties the wrong way (23 of 80 is 28.75, stored as a
double just under it), so they are computed on integers and converted to double last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", a, b)


def int_avg(col: Column | str) -> Column:
    """Aggregate: mean of the non-null integer values, truncated toward zero (-3.5 gives -3).
    Null when there is no non-null value."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, _div(F.sum(c).cast("long"), n))


def mean(col: Column | str, truncated: bool = True) -> Column:
    """Aggregate: ``int_avg``, or the true mean as a double unless ``truncated``."""
    return int_avg(col) if truncated else F.avg(col)


def ratio_whole(num: Column, den: Column) -> Column:
    """``num / den`` rounded exactly to a whole number, halves away from zero.

    Both arguments are integers. Null when ``den`` is zero or either is null.
    """
    n = num.cast("long")
    d = den.cast("long")
    whole = _div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -whole).otherwise(whole))


def ratio_tenths(num: Column, den: Column) -> Column:
    """``num / den`` rounded exactly to one decimal, halves away from zero, as a double.

    Both arguments are integers. Null when ``den`` is zero or either is null.
    """
    return ratio_whole(num.cast("long") * 10, den).cast("double") / 10.0


def pct(count: Column, total: Column) -> Column:
    """Percentage ``100 * count / total`` to one decimal (exact, halves away from zero);
    null when ``total`` is zero."""
    return ratio_tenths(count.cast("long") * 100, total)
