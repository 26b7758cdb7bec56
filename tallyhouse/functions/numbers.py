"""Deterministic arithmetic that does not depend on how rows are partitioned.

Floating-point sums depend on the order of their terms, so a total on a rounding boundary can differ
between runs. Hours and monetary amounts are therefore summed exactly, to six decimal places.

Spark converts between doubles and decimals via strings, which costs about as much as parsing a time entry.
For typical values, per-row work therefore uses integer arithmetic, which gives the same results. Decimal types
are used for totals, large values and thresholds, with a fallback to doubles for values that overflow a decimal.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

EXACT_DECIMAL_TYPE = "decimal(38,6)"
MILLION = 1e6
# Below this limit, a number ending in ".5" fits in the 15 significant digits that a double always preserves.
_SAFE_MAGNITUDE = 1e14
# Wide enough for any double that has a fractional part.
_FRACTIONAL_DECIMAL_TYPE = "decimal(22,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_exact_decimal(value: Column | str) -> Column:
    """Cast to a decimal with scale 6, returning null if the value has more than 32 integer digits."""
    return _to_column(value).try_cast(EXACT_DECIMAL_TYPE)


def to_millionths(value: Column | str) -> Column:
    """Convert a value below 1e8 to whole millionths, stored as a double. Rounding matches :func:`round_half_up`."""
    return _scale_and_round(_to_column(value), MILLION).cast("double")


class SplitSum(NamedTuple):
    """A sum split into whole units and a remainder in millionths. It is exact up to 2^53 units and never overflows.

    Partial sums in this form can be combined with aggregate or window functions.
    """

    units: Column
    rest: Column

    @classmethod
    @cache
    def of(cls, column: str) -> SplitSum:
        """Build aggregate expressions that sum a double column, rounding each value to six decimal places."""
        value = col(column).cast("double")
        units = rint(column)
        decimal_remainder = (
            value.try_cast(_FRACTIONAL_DECIMAL_TYPE)
            - units.try_cast(_FRACTIONAL_DECIMAL_TYPE)
        ) * int(MILLION)
        fast_remainder = when(
            F.abs(value) < _SAFE_MAGNITUDE / MILLION,
            to_millionths(value) - units * MILLION,
        )
        return cls(
            F.sum(units),
            F.sum(fast_remainder.otherwise(decimal_remainder).cast("bigint")),
        )

    @classmethod
    def named(cls, prefix: str) -> SplitSum:
        """Reference the columns that :meth:`columns` produced with this prefix."""
        return cls(col(f"{prefix}_units"), col(f"{prefix}_rest"))

    def columns(self, prefix: str) -> list[Column]:
        """Return both components as aliased columns for use in ``select`` or ``agg``."""
        return [self.units.alias(f"{prefix}_units"), self.rest.alias(f"{prefix}_rest")]

    def each(self, agg_func: Callable[[Column], Column]) -> SplitSum:
        """Apply the same aggregation to both components."""
        return SplitSum(agg_func(self.units), agg_func(self.rest))

    def plus(self, other: SplitSum) -> SplitSum:
        """Add two sums component-wise."""
        return SplitSum(self.units + other.units, self.rest + other.rest)

    def decimal(self) -> Column:
        """Return the sum as a decimal with scale 6, or null if there are no values or it overflows a long."""
        units, remainder = (
            part.try_cast("bigint").cast("decimal(19,0)")
            for part in (self.units, zero_if_null(self.rest))
        )
        return units + remainder * Decimal("0.000001")

    def double(self, places: int | None = None) -> Column:
        """Return the sum as the nearest double, first rounding to ``places`` if given, or 0 if there are no values."""
        value = self.decimal() if places is None else F.round(self.decimal(), places)
        return coalesce(value.cast("double"), self.units, lit(0.0))


def exact_sum(column: str) -> Column:
    """Sum a double column exactly and return a decimal; see :meth:`SplitSum.decimal`."""
    return SplitSum.of(column).decimal()


@cache
def total(column: str, places: int | None = None) -> Column:
    """Sum a double column exactly and return a double; see :meth:`SplitSum.double`."""
    return SplitSum.of(column).double(places)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double's decimal representation half away from zero, so 1.005 gives 1.01. Matches Spark's ``round``."""
    value = _to_column(value)
    scale_factor = 10.0**places
    fast_result = _scale_and_round(value, scale_factor) / scale_factor
    return when(F.abs(value) < _SAFE_MAGNITUDE / scale_factor, fast_result).otherwise(
        F.round(value, places)
    )


def _scale_and_round(value: Column, scale_factor: float) -> Column:
    """Multiply by ``scale_factor`` and round half away from zero, based on the value's decimal representation.

    A double's decimal representation is >= the rounding midpoint if and only if it is >= the double nearest that midpoint.
    """
    magnitude = F.abs(value)
    scaled_floor = floor(magnitude * scale_factor)
    return (
        scaled_floor + (magnitude >= (scaled_floor + 0.5) / scale_factor).cast("int")
    ) * signum(value).cast("int")


def round_decimal(value: Column | str, places: int) -> Column:
    """Round a decimal half away from zero and cast it to a double."""
    return F.round(value, places).cast("double")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(numerator, denominator) * 100


def finite(value: Column | str) -> Column:
    """Cast to a double, returning null for non-numeric, NaN or infinite values."""
    number = _to_column(value).try_cast("double")
    return when(F.abs(number) < math.inf, number)
