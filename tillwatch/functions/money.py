"""Monetary arithmetic whose results do not depend on summation order.

Tables store amounts as doubles rounded to cents. Sums and ratios are computed in whole cents,
which a double represents exactly up to 2**53. A double result cannot resolve cents beyond that
anyway, and unlike with decimal or integer sums, an extreme price cannot cause an overflow error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from tillwatch.functions.columns import ColumnOrName, column


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by price and round the decimal value half up to cents: 1.005 gives 1.01."""
    return F.round(column(quantity) * column(unit_price), 2)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount that is already rounded to two decimal places to whole cents."""
    return rint(column(amount) * 100)


def total(amount: ColumnOrName) -> Column:
    """Sum amounts, exact to the cent. Returns null if there are no non-null amounts."""
    return F.sum(to_cents(amount)) / 100


def difference(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    """Subtract ``deduction`` from ``amount``, exact to the cent."""
    return (to_cents(amount) - to_cents(deduction)) / 100


def average(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount by a count, rounding half up to cents; null unless the count is positive."""
    return when(column(count) > 0, F.round(to_cents(amount) / column(count)) / 100)


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up.

    Both inputs must be whole numbers. Returns null unless ``whole`` is positive.
    """
    scale = 10.0**places
    return when(
        column(whole) > 0, F.round(column(part) * (100 * scale) / column(whole)) / scale
    )
