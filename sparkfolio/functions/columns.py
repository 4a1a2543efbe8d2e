"""Column expressions shared by the analyses (all JVM-side, no Python per row)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_even(c, digits: int = 0) -> Column:
    """Round halves to even on the decimal value, as in DuckDB's ``round_even``.

    ``rint(x * 10^d) / 10^d`` agrees with the decimal rule for the values met
    here; ``bround`` on doubles can disagree on ties such as 0.145.
    """
    if digits == 0:
        return F.rint(col(c))
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def map_categories(c, groups: Mapping[str, Iterable], default=None) -> Column:
    """Many-to-one lookup by exact membership; unmatched values get ``default``."""
    expr = None
    for label, members in groups.items():
        cond = col(c).isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def bin_ranges(c, bins: Sequence[tuple], default=None) -> Column:
    """Labelled intervals from ``(label, low, high, low_closed, high_closed)`` tuples.

    ``None`` bounds are open ends. The first matching interval wins; values in
    no interval (and nulls) get ``default``.
    """
    x = col(c)
    expr = None
    for label, lo, hi, lo_closed, hi_closed in bins:
        cond = x.isNotNull()
        if lo is not None:
            cond = cond & ((x >= lo) if lo_closed else (x > lo))
        if hi is not None:
            cond = cond & ((x <= hi) if hi_closed else (x < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def severity_class(c="Severity") -> Column:
    """Minor for severity 1-2, Severe for 3-4."""
    return F.when(col(c).isin(1, 2), F.lit("Minor")).when(col(c).isin(3, 4), F.lit("Severe"))


def period_of_day(ts) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night 21-4."""
    h = F.hour(col(ts))
    return (
        F.when(h.between(5, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 20), "Evening")
        .when(h.isNotNull(), "Night")
    )


def day_type(ts) -> Column:
    """Weekend for Saturday and Sunday (``dayofweek`` 7 and 1), else Weekday."""
    d = F.dayofweek(col(ts))
    return F.when(d.isin(1, 7), "Weekend").when(d.isNotNull(), "Weekday")


def season(ts) -> Column:
    """Winter Dec-Feb, Spring Mar-May, Summer Jun-Aug, Fall Sep-Nov."""
    m = F.month(col(ts))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
    )


def month_abbrev(ts) -> Column:
    """English three-letter month name (Jan..Dec), independent of locale."""
    names = F.array(*[F.lit(x) for x in
                      ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]])
    return F.element_at(names, F.month(col(ts)))


def month_label(ts) -> Column:
    """'Jan 2023' style label."""
    return F.concat_ws(" ", month_abbrev(ts), F.year(col(ts)).cast("string"))


def quarter_label(ts) -> Column:
    """'Q1 2018' style label."""
    return F.concat(F.lit("Q"), F.quarter(col(ts)), F.lit(" "), F.year(col(ts)))


def completed_years(start, end) -> Column:
    """Whole years from ``start`` to ``end`` (birthday rule)."""
    return F.floor(F.months_between(col(end), col(start)) / F.lit(12)).cast("int")
