"""Money arithmetic that is exact to the cent and independent of row order.

Amounts are stored as doubles. Summing them directly would make totals depend on partitioning, so
euro amounts are summed as whole cents: a double represents these exactly up to 2**53 and avoids
integer overflow. Ties always round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    replace,
    rint,
    split_part,
    substring_index,
    try_divide,
    when,
)

# Ten billion amounts of this size can be summed without decimal overflow.
_DECIMAL_RANGE = 1e18
# Conservative bound on the relative error of a product of three doubles.
_RELATIVE_TOLERANCE = 1e-14


def to_cents(euro_col: str) -> Column:
    """Convert euro amounts that are already rounded to two decimal places to whole cents."""
    return rint(col(euro_col) * 100)


def to_euros(cents: Column) -> Column:
    return cents / 100


def sum_cents(euro_col: str = "amount_eur") -> Column:
    """Sum euro amounts as whole cents, returning null if there are no values to sum."""
    return F.sum(to_cents(euro_col))


def sum_euros(euro_col: str = "amount_eur") -> Column:
    """Return the exact sum of euro amounts that are already rounded to cents."""
    return to_euros(sum_cents(euro_col))


def additive_totals() -> list[Column]:
    """Return booking measures that can be re-aggregated: `nb_bookings`, `nb_priced` and `cents`."""
    return [
        count("*").alias("nb_bookings"),
        count("amount_eur").alias("nb_priced"),
        sum_cents().alias("cents"),
    ]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll up `additive_totals` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("nb_bookings", "nb_priced", "cents")]


def revenue_metrics() -> list[Column]:
    """Derive `nb_bookings`, `revenue_eur` and `avg_amount_eur` from `additive_totals`."""
    cents = col("cents")
    return [
        col("nb_bookings"),
        to_euros(cents).alias("revenue_eur"),
        to_euros(rounded_ratio(cents, col("nb_priced"))).alias("avg_amount_eur"),
    ]


def sum_amounts(amount: str = "amount") -> Column:
    """Sum amounts at ten decimal places, then round the total to cents.

    Amounts too large for a decimal sum are summed separately to preserve the precision of the rest.
    """
    value = col(amount)
    in_range = F.abs(amount) < _DECIMAL_RANGE
    exact_sum = F.round(F.sum(when(in_range, value.cast("decimal(38,10)"))), 2).cast(
        "double"
    )
    out_of_range_sum = F.sum(when(~in_range, value))
    return coalesce(exact_sum + out_of_range_sum, exact_sum, out_of_range_sum)


def convert(amount: Column, rate: Column) -> Column:
    """Multiply `amount` by `rate` and round to cents; return null for a null or non-finite rate.

    Uses double arithmetic unless the product is within floating-point error of a half cent, such
    as 1.005. Only those products are recomputed with decimals, which are exact but much slower.
    """
    cents = amount * rate * 100
    rounded_cents = rint(cents)
    is_near_tie = (
        0.5 - F.abs(cents - rounded_cents) <= F.abs(cents) * _RELATIVE_TOLERANCE
    )
    (significand, exponent), (rate_significand, rate_exponent) = (
        _split_significand_exponent(amount),
        _split_significand_exponent(rate),
    )
    exact_euros = concat_ws(
        "E", significand * rate_significand, exponent + rate_exponent
    ).try_cast("decimal(38,2)")
    rounded_euros = coalesce(
        when(is_near_tie, exact_euros.cast("double")), to_euros(rounded_cents)
    )
    # A tiny refund can round to -0.0; adding zero normalizes it to 0.0.
    return when(is_finite(rate), rounded_euros + 0.0)


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """Divide two whole numbers with exact rounding, returning null if the denominator is 0."""
    scale = 10**places
    return F.round(try_divide(numerator * scale, denominator)) / scale


def _split_significand_exponent(value: Column) -> tuple[Column, Column]:
    """Split a double into an integer significand and a base-10 exponent."""
    text = value.cast("string")
    mantissa = substring_index(text, "E", 1)
    exponent = coalesce(split_part(text, lit("E"), lit(2)).try_cast("int"), lit(0))
    decimal_places = length(substring_index(mantissa, ".", -1))
    return (
        replace(mantissa, lit(".")).try_cast("decimal(18,0)"),
        exponent - decimal_places,
    )
