"""Column expressions for comparing prices and ratios.

Floating-point means depend on summation order, which is nondeterministic on a cluster. Always
compare means using ``prices_differ`` or ``round_for_comparison``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, when

from tianguis.domain import MAX_PRICE, MIN_PRICE

COMPARISON_DECIMALS = 9
PRICE_TOLERANCE = 1e-9


def is_plausible_price(price: Column) -> Column:
    """Return whether a price is in the plausible range. Null input gives null; NaN gives false."""
    return price.between(MIN_PRICE, MAX_PRICE)


def is_missing(price: Column) -> Column:
    """Return whether a price is null or NaN."""
    return price.isNull() | isnan(price)


def is_finite(price: Column) -> Column:
    """Return whether a price is neither NaN nor infinite. Null input gives null."""
    return F.abs(price) < float("inf")


def known(price: Column) -> Column:
    """Replace NaN with null so that aggregate functions ignore it."""
    return when(~isnan(price), price)


def prices_differ(left: Column, right: Column) -> Column:
    """Return whether two prices differ by more than the tolerance, or null if either is null."""
    return (left != right) & (F.abs(left - right) > PRICE_TOLERANCE)


def is_revised(old: Column, new: Column) -> Column:
    """Return whether a price changed, including to or from null. Never returns null."""
    return coalesce(prices_differ(old, new), old.isNull() != new.isNull())


def round_for_comparison(value: Column | str) -> Column:
    """Round a value to the precision used for rankings and threshold checks."""
    return F.round(value, COMPARISON_DECIMALS)


def relative_change(new: Column, base: Column) -> Column:
    """Return the change from ``base`` as a ratio (0.1 is 10%), or null unless ``base`` > 0."""
    return when(base > 0, (new - base) / base)
