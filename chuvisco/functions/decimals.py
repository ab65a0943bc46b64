"""Exact rounding of means and ratios of decimals, half away from zero.

Spark's ``avg`` keeps only four extra places and decimal division rounds at a
precision-dependent scale, so ``round(avg(x), 1)`` can round twice.  These
helpers compute the quotient of integral decimals exactly and round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = T.DecimalType(38, 0)


def ratio_rounded(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to an integer.

    Both arguments hold integral values.  NULL when either is NULL or the
    denominator is not positive.
    """
    n = numerator.cast(INTEGRAL)
    d = denominator.cast(INTEGRAL)
    doubled = F.abs(n) * 2 + d
    two_d = d * 2
    magnitude = ((doubled - doubled % two_d) / two_d).cast(INTEGRAL)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def scaled_quotient(total: Column, count: Column, scale_in: int, scale_out: int) -> Column:
    """total / count rounded half away from zero to ``scale_out`` places.

    ``total`` is a decimal with ``scale_in`` places (a sum), ``count`` an integer.
    The result is a decimal with ``scale_out`` places, NULL when count is 0.
    """
    unscaled = (total * (10**scale_in)).cast(INTEGRAL)
    if scale_out <= scale_in:
        numerator, denominator = unscaled, count * (10 ** (scale_in - scale_out))
    else:
        numerator, denominator = unscaled * (10 ** (scale_out - scale_in)), count
    return shift_places(ratio_rounded(numerator, denominator), scale_out)


def shift_places(integral: Column, places: int) -> Column:
    """An integral decimal divided by 10**places, exactly."""
    if places == 0:
        return integral
    return integral * F.lit(Decimal(1).scaleb(-places))


def exact_mean(values: Column, scale_in: int, scale_out: int) -> Column:
    """Aggregate: exact mean of the non-null decimals, rounded once."""
    return scaled_quotient(F.sum(values), F.count(values), scale_in, scale_out)


def typed(column: Column, precision: int, scale: int) -> Column:
    return column.cast(T.DecimalType(precision, scale))
