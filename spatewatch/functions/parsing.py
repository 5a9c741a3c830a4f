"""Strict string parsers that return null for invalid input instead of raising an error.

Spark's casts accept values that the source formats do not allow ('2020-1-1', '1d'), so each
cast is guarded by a regex for the exact format.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.functions import as_column
from spatewatch.functions.numbers import finite_or_null

DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def with_parsed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions used in downstream filters.

    Predicate pushdown copies an expression into every pushed filter, so the same text is parsed
    repeatedly. The single-row generator used here blocks that pushdown.
    """
    parsed_cols = F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, parsed_cols).select(
        *dict.fromkeys([*df.columns, *columns])
    )


def strict_date(text: Column | str) -> Column:
    """Parse a valid date in the exact format yyyy-MM-dd."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_time(text: Column | str) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss as ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def decimal(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces and an exponent."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def trimmed(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))
