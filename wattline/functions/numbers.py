"""Parsing, rounding and integer arithmetic for price and power values. Ties always round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from wattline.functions.columns import as_column

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_SMALL_EXPONENT_PATTERN = r"[eE][+-]?0*\d{1,4}\s*\z"
# Zero with any exponent, or any number with a huge negative exponent. Spark's cast rejects these or is slow on them.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\A\s*[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?\d+|{_MANTISSA}[eE]-0*+\d{{5,}})\s*\z"
)

# Corrects exact ties that floating-point error left just below the midpoint. Too small to affect other values.
_ROUNDING_GUARD_FACTOR = 1 + 2.0**-50


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def parse_decimal(text: Column | str, decimal_type: DecimalType) -> Column:
    """Parse a number with optional sign, exponent and surrounding spaces. Return null if invalid or out of range."""
    text = as_column(text)
    has_exponent = text.contains("e") | text.contains("E")
    return (
        # Allow only printable ASCII: the cast would accept non-ASCII digits and trim control characters like spaces.
        F.when(text.rlike("[^ -~]"), None)
        .when(~has_exponent, text.try_cast(decimal_type))
        .when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type))
        .when(text.rlike(_SMALL_EXPONENT_PATTERN), text.try_cast(decimal_type))
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def checked_cast(col_name: str, data_type: DataType) -> Column:
    """Cast a column and fail the job if a value doesn't fit, regardless of the session's ANSI setting."""
    value = F.col(col_name)
    error_message = F.concat(
        F.lit(f"{col_name} does not fit {data_type.simpleString()}: "),
        value.cast("string"),
    )
    return F.coalesce(
        value.try_cast(data_type),
        F.when(value.isNotNull(), F.raise_error(error_message)),
    )


def to_cents(price: Column | str) -> Column:
    """Convert a price with two decimal places to integer cents, so that sums are exact and order-independent."""
    return F.rint(as_column(price).cast("double") * 100).cast("long")


def round_to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Round a computed double once to the scale of ``decimal_type``."""
    unscaled = F.floor(
        F.abs(value) * (10**decimal_type.scale * _ROUNDING_GUARD_FACTOR) + 0.5
    ) * F.signum(value).cast("long")
    return unscaled_to_decimal(unscaled, decimal_type)


def unscaled_to_decimal(unscaled: Column, decimal_type: DecimalType) -> Column:
    """Convert an unscaled integer to ``decimal_type``, e.g. 1234 to 12.34 at scale 2."""
    return (
        unscaled.cast(DecimalType(18, 0))
        * F.lit(Decimal(1).scaleb(-decimal_type.scale))
    ).cast(decimal_type)


def exact_mean(
    total: Column | str, count: Column | str, decimal_type: DecimalType
) -> Column:
    """Divide a decimal total by a count, rounding once. Return null if the count is 0.

    Spark's decimal ``avg`` first rounds to four extra places, so rounding it again can be off by one in the last digit.
    """
    return F.try_divide(total, count).cast(decimal_type)
