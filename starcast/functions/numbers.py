"""Column expressions for parsing and cleaning numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, length, lit, rint, when

# Optional sign, ASCII digits with an optional point, optional exponent; spaces may surround it.
# A cast alone would also accept 'NaN', 'Infinity', '1d' and hexadecimal numbers.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def parse_decimal(text: Column) -> Column:
    """Parse text as a double. Return null unless the entire string is a finite decimal number."""
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a double with ties away from zero, avoiding `F.round`'s per-row BigDecimal allocation."""
    scale = 10.0**decimals
    # Increasing the scale by one ULP breaks ties away from zero; adding 0.0 normalizes -0.0 to 0.0.
    return rint(_to_column(value) * math.nextafter(scale, math.inf)) / scale + 0.0


def floor_power_of_two(count: Column) -> Column:
    """Return the largest power of two less than or equal to a positive integer."""
    return call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(count)) - 1)
