"""Exact two-place means and the health score, in integer hundredths.

``round(avg(x), 2)`` rounds twice (``avg`` of ``decimal(5,2)`` is ``decimal(9,6)``) and
``avg`` of an integer is a double, so neither is exact. Every mean here is carried as a sum
of hundredths ``S`` (a ``bigint``) and a row count ``n``; the mean rounded half away from
zero to two places is ``sign(S) * ((2*|S| + n) div (2*n))`` hundredths. The sums are
associative, so they can be pre-aggregated map-side, merged across stream batches, or
saved as state and merged later, and the final rounding is still exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(col: str | Column) -> Column:
    """A two-place decimal (or an integer) as a ``bigint`` count of hundredths."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast("long")


def rounded_hundredths(sum_h: str, n: str) -> Column:
    """Mean of a sum of hundredths over ``n`` rows, rounded half away from zero, in hundredths.

    Null when ``n`` is 0 or null. Arithmetic is ``decimal(38,0)`` so no sum can overflow it.
    """
    s = f"cast({sum_h} as decimal(38,0))"
    return F.expr(
        f"case when {n} > 0 then sign({s}) * ((2 * abs({s}) + {n}) div (2 * {n})) end"
    ).cast("long")


def from_hundredths(h: str | Column, precision: int = 12) -> Column:
    """Hundredths back to ``decimal(precision, 2)``. ANSI casts fail loudly on overflow."""
    c = F.col(h) if isinstance(h, str) else h
    return (c.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(
        f"decimal({precision},2)")


def exact_mean(sum_h: str, n: str, precision: int = 12) -> Column:
    """Exact mean, rounded half away from zero to two places, as ``decimal(precision, 2)``."""
    return from_hundredths(rounded_hundredths(sum_h, n), precision)


def health_score_hundredths(err_h: str, rt_h: str, cpu_h: str, incidents: str) -> Column:
    """Score ``100 - 5*err - rt/20 - cpu/10 - 0.5*incidents`` in hundredths, rounded once.

    Inputs are the already-rounded means in hundredths. Twenty times the exact score in
    hundredths is an integer ``x``; the score rounded half away from zero is
    ``sign(x) * ((|x| + 10) div 20)``. The score is not clamped.
    """
    x = (f"(200000 - 100 * cast({err_h} as decimal(38,0)) - cast({rt_h} as decimal(38,0))"
         f" - 2 * cast({cpu_h} as decimal(38,0)) - 1000 * cast({incidents} as decimal(38,0)))")
    return F.expr(f"sign({x}) * ((abs({x}) + 10) div 20)").cast("long")
