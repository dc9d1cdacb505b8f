"""Column expressions for null checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))
