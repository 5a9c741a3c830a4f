"""Shared test helpers."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spatewatch.plans.statements import load_statements
from spatewatch.sources.tables import SCHEMAS, table_path


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def check_schema_and_collect(df: DataFrame, expected_schema: str) -> pd.DataFrame:
    """Assert that column names and types match a DDL schema, then collect to pandas."""
    assert (
        df.schema.simpleString() == StructType.fromDDL(expected_schema).simpleString()
    )
    return df.toPandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_plan_sql(data_dir, plan_name: str) -> pa.Table:
    """Run the named plan's SQL statement in DuckDB and return the result."""
    return run_sql(data_dir, load_statements()[plan_name])


def assert_same_rows(actual, expected) -> None:
    """Assert equal schemas and unordered rows, with a float tolerance for summation order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def auc(labels, scores) -> float:
    """Compute ROC AUC from average ranks, treating missing scores as 0."""
    is_positive = np.asarray(labels).astype(bool)
    ranks = pd.Series(np.asarray(scores, dtype=float)).fillna(0).rank().to_numpy()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def find_connected_components(nodes, get_neighbours) -> list[set]:
    """Return the connected components of ``nodes``, ignoring neighbours outside that set."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in get_neighbours(node)
            }
            & unvisited
        ):
            unvisited -= frontier
            component = component | frontier
        components.append(component)
    return components


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(date_as_object=False)
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in pdf.columns if name not in non_float_cols]
    sort_keys = pd.concat([pdf[non_float_cols], pdf[float_cols].round(6)], axis=1)
    return pdf.loc[
        sort_keys.sort_values(non_float_cols + float_cols).index
    ].reset_index(drop=True)
