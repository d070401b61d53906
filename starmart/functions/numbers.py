"""Column expressions for counts and ratios."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, lit, substring_index, when

from starmart.functions.columns import as_column

# Holds products and sums of 64-bit counts without rounding.
WIDE_INTEGER = "decimal(38, 0)"


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer (``5``, ``-5``, ``5.0``, ``5e2``), or return null if invalid.

    Unlike a cast, this neither trims whitespace nor truncates a fractional part.
    """
    text = as_column(text)
    decimal = text.try_cast("decimal(38, 19)")
    # The second condition rejects values so small that the decimal cast rounded them to zero.
    is_integer = (decimal == floor(decimal)) & (
        (decimal != 0) | text.rlike("^-?[0.]+[eE]")
    )
    return when(
        text.rlike(r"^-?\d+(?:\.0+)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(
        text.rlike(r"^-?\d+(?:\.\d+)?[eE][+-]?\d{1,3}\z"),
        when(is_integer, decimal.try_cast("bigint")),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def per_100k(count: Column | str, population: Column | str) -> Column:
    """Return the rate per 100,000 residents, or null unless the population is positive."""
    return safe_ratio(as_column(count).cast("double") * 100_000, population)


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(as_column(value), lit(0))
