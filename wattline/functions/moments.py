"""Compute the mean, standard deviation and z-score of prices from exact integer sums.

The sums are the count, sum and sum of squares of the prices in integer cents. They can be added and subtracted in any
order, so partial aggregates are mergeable, identical prices give a standard deviation of exactly 0, and results do not
depend on partitioning. The functions in this module read them from the columns named in ``SUM_COLUMNS``.

A square can overflow 64 bits, and wide decimals cost several times as much per row, so it is stored in two parts as
``squares_high * 2^22 + squares_low``. This is enough for billions of prices of a million dollars each.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattline.functions.numbers import to_cents, unscaled_to_decimal

SUM_COLUMNS = ("priced_rows", "cents_total", "squares_high", "squares_low")

_LOW_BITS = 22


def sum_terms(cents: Column) -> dict[str, Column]:
    """Return the contribution of a price in cents to each sum. Nulls contribute nothing."""
    # With cents = high * 2^22 + low, the square is high * cents * 2^22 + low * cents, and neither product overflows.
    high = F.shiftright(cents, _LOW_BITS)
    low_product = _low_bits(cents) * cents
    square_parts = high * cents + F.shiftright(low_product, _LOW_BITS), _low_bits(
        low_product
    )
    return dict(
        zip(SUM_COLUMNS, (cents.isNotNull().cast("long"), cents, *square_parts))
    )


def price_sums(price: Column | str = "price") -> list[Column]:
    """Return the aggregate expressions for ``SUM_COLUMNS``."""
    return [
        F.sum(term).alias(name) for name, term in sum_terms(to_cents(price)).items()
    ]


def mean() -> Column:
    """Return the mean price, or null if there are no prices."""
    return F.expr("try_divide(cents_total, 100 * priced_rows)")


def rounded_mean(
    decimal_type: DecimalType,
    sum_col: str = "cents_total",
    count_col: str = "priced_rows",
) -> Column:
    """Return the mean price rounded once to ``decimal_type``, using integer arithmetic cheap enough to run per row."""
    units_per_cent = 10 ** (decimal_type.scale - 2)
    whole_cents = f"{sum_col} div {count_col}"
    fractional_units = f"({2 * units_per_cent} * ({sum_col} % {count_col}) + if({sum_col} < 0, -{count_col}, {count_col})) div (2 * {count_col})"
    return unscaled_to_decimal(
        F.expr(
            f"if({count_col} > 0, {units_per_cent} * ({whole_cents}) + {fractional_units}, NULL)"
        ),
        decimal_type,
    )


def deviation() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two prices."""
    fits_long = f"priced_rows * ({2**_LOW_BITS}D * squares_high + squares_low) < 9e18"
    numerator = f"if({fits_long}, {_variance_numerator_sql('bigint')}, {_variance_numerator_sql('decimal(19,0)')})"
    return F.expr(
        f"sqrt(try_divide({numerator}, double(priced_rows) * (priced_rows - 1))) / 100"
    )


def z_score(price: Column | str, stddev: Column) -> Column:
    """Return ``(price - mean) / stddev``, or null if ``stddev`` is 0 or null."""
    count = F.col("priced_rows").cast("double")
    return F.try_divide(
        count * to_cents(price) - F.col("cents_total"), count * 100 * stddev
    )


def _low_bits(value: Column) -> Column:
    return value.bitwiseAND(2**_LOW_BITS - 1)


def _variance_numerator_sql(exact_type: str) -> str:
    """Build the SQL for ``n * sum(x^2) - sum(x)^2``, evaluated in ``exact_type`` to avoid precision loss."""
    sum_of_squares = (
        f"cast(squares_high AS {exact_type}) * {2**_LOW_BITS} + squares_low"
    )
    return f"double(priced_rows * ({sum_of_squares}) - cast(cents_total AS {exact_type}) * cents_total)"
