"""Measure expressions: unit conversion, null-safe sums and report formatting.

Trade values arrive in thousand USD and weights in metric tons, both as
``DECIMAL(18,3)``. Sums stay in decimal so totals do not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions._cols import as_col

MEASURE_TYPE = "decimal(38,3)"


def usd(v: Column | str) -> Column:
    """Value in USD from a value in thousand USD (null stays null)."""
    return as_col(v) * F.lit(1000).cast("decimal(4,0)")


def total(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for an empty or all-null group."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast(MEASURE_TYPE)


def as_measure(c: Column | str) -> Column:
    return as_col(c).cast(MEASURE_TYPE)


def whole_units(c: Column | str) -> Column:
    """Truncate toward zero to a whole number (``BIGINT``)."""
    return as_col(c).cast("bigint")


def format_measure(c: Column | str) -> Column:
    """Report text of a number: half-to-even to whole units, thousands commas.

    ``0.5`` gives ``'0'``, ``2.5`` gives ``'2'``, ``1234.4`` gives ``'1,234'``;
    null or text that is not a number gives ``''``.
    """
    number = as_col(c).try_cast("decimal(38,6)")
    return F.coalesce(F.format_number(F.bround(number, 0), 0), F.lit(""))
