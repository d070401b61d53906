"""Column expressions missing from ``pyspark.sql.functions``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, get, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return get(transform(array(value), lambda x: body(x)), 0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))
