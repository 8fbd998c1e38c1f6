"""Column expressions for scaled error metrics and the cost of forecast errors."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

_SIGNIFICANT_DECIMALS = 8


@dataclass(frozen=True)
class Penalties:
    """Per-unit cost of understock (lost sales) and overstock (idle stock), as a fraction of price."""

    understock: float = 1.0
    overstock: float = 0.25

    def __post_init__(self):
        if min(self.understock, self.overstock) < 0:
            raise ValueError("penalties cannot be negative")

    @property
    def service_level(self) -> Fraction:
        """The demand quantile that minimizes expected cost (the newsvendor critical ratio)."""
        under = Fraction(str(self.understock))
        over = Fraction(str(self.overstock))
        return under / (under + over)

    def loss(self, forecast: Column, actual: Column) -> Column:
        """Return the penalty-weighted error in units, or null if either input is null."""
        error = forecast - actual
        return when(error >= 0, error * self.overstock).otherwise(
            -error * self.understock
        )


def rmsse(mse: Column, scale: Column) -> Column:
    """Return the root mean squared scaled error, or null if the scale is 0 (constant history)."""
    return sqrt(try_divide(mse, scale))


def total(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def round_to_units(value: Column) -> Column:
    """Round half to even, to a whole number of units."""
    return bround(value).cast("long")


def round_to_cents(amount: Column) -> Column:
    """Round half to even, to two decimals, after removing float noise from summation order."""
    return bround(bround(amount, _SIGNIFICANT_DECIMALS), 2)


def excess(value: Column, limit: Column) -> Column:
    """Return the amount by which ``value`` exceeds ``limit``, or 0 if it does not."""
    return greatest(value - limit, lit(0))
