"""Column helpers for money, rounding and safe arithmetic.

All helpers return Column expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried as DOUBLE, but double sums depend on the order rows are
# added in, which differs between runs and partitionings.  Money sums are
# therefore taken over exact fixed-point units (1/10000 of a pound): prices
# have at most a few decimals, so every line value is exact at that scale,
# and a sum of longs is exact and order-independent.
MONEY_SCALE = 10000


def money_units(c: Column) -> Column:
    """A money value as an exact count of 1/10000 pound units (LONG)."""
    return F.round(c * F.lit(float(MONEY_SCALE))).cast("long")


def money_sum(c: Column) -> Column:
    """Exact, order-independent sum of a DOUBLE money column, as DOUBLE."""
    return F.sum(money_units(c)) / F.lit(float(MONEY_SCALE))


def sum_units(units: Column) -> Column:
    """Sum of money already in exact units (LONG), back to pounds as DOUBLE."""
    return F.sum(units) / F.lit(float(MONEY_SCALE))


def units_to_money(units: Column) -> Column:
    return units / F.lit(float(MONEY_SCALE))


def round_half_away(c: Column, places: int) -> Column:
    """Round a DOUBLE half away from zero on its binary value.

    Scaling first and rounding to an integer rounds the stored binary value,
    so 1.005 (stored just below 1.005) gives 1.0, as most SQL engines do,
    where rounding the decimal text would give 1.01.
    """
    scale = float(10**places)
    return F.round(c.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Floating division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ceil_div(num: Column, den: Column) -> Column:
    """Integer ceiling of num / den for non-negative num and positive den."""
    return F.floor((num + den - F.lit(1)) / den).cast("long")
