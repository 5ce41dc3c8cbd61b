"""Exact arithmetic on amounts and counts.

Tables store amounts as doubles, but floating-point sums are order-dependent and floating-point
quotients can round the wrong way near a tie. Amounts are therefore summed as decimals and quotients
are rounded with integer arithmetic, so results do not depend on partitioning. Ties round away from
zero (HALF_UP), and division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

# The export reports amounts with at most six decimal places.
AMOUNT_PLACES = 6
AMOUNT = f"decimal(38,{AMOUNT_PLACES})"


def to_decimal_amount(value: ColumnOrName) -> Column:
    """Cast a number to the decimal amount type, e.g. the double 14.99 becomes exactly 14.99."""
    return as_column(value).cast(AMOUNT)


def amount_sum(value: ColumnOrName) -> Column:
    """Return the group's exact decimal sum, or null if there are no values."""
    return F.sum(to_decimal_amount(value))


def amount_sum_or_zero(value: ColumnOrName) -> Column:
    """Return the group's exact sum cast to double, or 0 if there are no values."""
    return F.zeroifnull(amount_sum(value)).cast("double")


def round_to_cents(value: ColumnOrName) -> Column:
    """Round an amount to two decimal places and cast it to double."""
    return F.round(to_decimal_amount(value), 2).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def comparable_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Scale to integers and divide without rounding, so 29.97 / 3 and 9.99 / 1 compare equal."""
    scale = 10**AMOUNT_PLACES
    return ratio(
        to_decimal_amount(numerator) * scale, to_decimal_amount(denominator) * scale
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Round the quotient to ``places`` decimals, using integer division with one guard digit."""
    scale = 10 ** (places + 1)
    scaled_quotient = F.call_function(
        "div",
        to_decimal_amount(numerator) * scale,
        F.nullifzero(to_decimal_amount(denominator)),
    )
    return F.round(scaled_quotient, -1) / scale


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Return the mean of the group's non-null values, rounded to ``places`` decimals."""
    return rounded_ratio(amount_sum(value), F.count(value), places)


def rounded_share(condition: ColumnOrName) -> Column:
    """Return the fraction of the group's rows matching ``condition``, rounded to four decimals."""
    return rounded_ratio(F.count_if(condition), F.count("*"), 4)


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error before comparing a double with an integer or half-integer."""
    return F.round(value, 10)
