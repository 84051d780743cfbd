"""Ratios and conditional counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition counts 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def percent_half_up(num, den, places: int = 2) -> Column:
    """num*100/den rounded half up to ``places`` decimals by integer arithmetic.

    NULL when the divisor is 0 or NULL. Both inputs are non-negative counts.
    """
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    scale = 10 ** places
    scaled = F.floor((num * (200 * scale) + den) / (den * 2))
    return F.when(den != 0, scaled / F.lit(float(scale)))


def ratio(num, den) -> Column:
    """Plain num/den as double, NULL on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rate(num, den, percent: bool = False) -> Column:
    return percent_half_up(num, den) if percent else ratio(num, den)


def money_cents(col) -> Column:
    """Money with two decimal places as exact integer cents (NULL stays NULL)."""
    return F.round(_col(col) * 100).cast("bigint")


def cents_total(cents_sum, divisor: float = 100.0) -> Column:
    """An exact integer sum of cents turned into a double amount with one rounding."""
    return _col(cents_sum).cast("double") / F.lit(divisor)
