"""Column expression helpers for operators that run without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def or_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())
