"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, protects against executor loss, keeps generated IDs
stable and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spatewatch.limits import broadcast_if_small
from spatewatch.storage.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a new temporary path, deleted with the active scope or, without one, at exit."""
    scope = _active_scope.get()
    if scope is not None:
        return f"{scope}/{name}-{uuid4().hex}"
    folder = _new_scratch_folder(spark)
    folder.remove_at_exit()
    return f"{folder}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    folder = _new_scratch_folder(spark)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = scratch_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def prepare_lookup_table(rows: DataFrame, name: str) -> DataFrame:
    """Prepare the lookup side of a many-to-one join whose other side may be skewed.

    The rows are materialized, counted and broadcast if small. Otherwise both sides get a new
    shuffle, which adaptive execution needs: it cannot split a skewed join on top of an aggregate.
    """
    rows = materialize(rows, name)
    return broadcast_if_small(rows, rows.count())


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when each query finishes instead of waiting for garbage collection.

    Use this for a sequence of expensive steps that each write a table and never reuse a shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/spatewatch-{uuid4().hex}"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spatewatch-"))
    return sc.getCheckpointDir()
