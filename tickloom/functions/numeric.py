"""Safe arithmetic that returns null or zero on invalid input instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, udf, when


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero or either operand is null."""
    return try_divide(new, old) - 1


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true, and 0.0 if it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def format_fixed_decimals(value: Column | str, decimals: int) -> Column:
    """Format to ``decimals`` places, rounding the exact binary value. Null becomes ``"nan"``.

    Spark's built-in formatters first convert the double to a short decimal, so they round
    near-ties incorrectly. This uses a Python UDF and is intended for small report views.
    """

    def render(number: float | None) -> str:
        return "nan" if number is None else f"{number:.{decimals}f}"

    return udf(render, "string", useArrow=True)(value)
