"""Column expressions and joins shared by the corpus operators. None of them uses Python UDFs."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.storage.scratch import materialize

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_key() -> Column:
    """Return the 128-bit MD5 digest of ``text``.

    Results are keyed by this digest rather than by ``doc_id``, so duplicate texts are processed
    once and null or duplicate IDs do not affect correctness.
    """
    return F.unhex(F.md5(to_utf8_bytes("text")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if array functions reuse it."""
    return F.transform(F.array(value), body)[0]


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the byte segments before, between and after the spans.

    Spans must be sorted, non-overlapping structs with ``start`` and ``end`` fields.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    return let(
        data,
        lambda value: F.zip_with(
            starts, ends, lambda start, end: F.substring(value, start + 1, end - start)
        ),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans and concatenate the remaining bytes."""
    return F.array_join(split_around_spans(data, spans).cast("array<string>"), "").cast(
        "binary"
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive`` computes from it."""
    temp_name = temp_column_name()
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(derive(F.col(temp_name))))
        .drop(temp_name)
    )


def with_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, derive: ColumnDeriver
) -> DataFrame:
    """Left join ``lookup`` on ``join_key`` and add the columns returned by ``derive``.

    ``derive`` receives the matching row as a struct, or null if there is no match. ``lookup``
    must have one row per ``key``. It should be materialized so that adaptive query execution
    can split a skewed key in ``df`` across multiple tasks.
    """
    right_key = temp_column_name()
    match_column = temp_column_name()
    values = F.struct(*lookup.drop("key").columns)
    lookup = lookup.select(F.col("key").alias(right_key), values.alias(match_column))
    left_key = temp_column_name()
    joined = df.withColumn(left_key, join_key).join(
        lookup, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(dict(derive(F.col(match_column)))).drop(
        left_key, right_key, match_column
    )


def prepare_hash_join_side(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and hint a shuffle hash join to avoid sorting the other side.

    Intended for narrow tables that grow with the corpus.
    """
    return materialize(df, name).hint("shuffle_hash")
