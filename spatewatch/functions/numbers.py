"""Numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.functions import as_column

BINS_PER_LOG_UNIT = 2048


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN highest, which would trigger alerts."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def log_bin(value: Column | str) -> Column:
    """Return a log-scale histogram bin. Bins need no preset range and do not depend on row count.

    Bin indices increase with the value and bins are about 0.05% wide; zero has its own bin.
    Values up to 1,000 use at most 15,000 bins.
    """
    return F.signum(value) * F.ceil(F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
