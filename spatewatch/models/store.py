"""Versioned model storage. Each save adds a version that is committed only once fully written."""

from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from spatewatch.storage.commits import CommitLog
from spatewatch.storage.outputs import OutputFolder


def save_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], object], **details: Any
) -> None:
    """Write a new version with ``write_fn`` and commit it, storing ``details`` as JSON."""
    version = uuid4().hex
    write_fn(f"{path}/versions/{version}")
    CommitLog(spark, f"{path}/commits").append({"version": version, "details": details})


def get_current_version(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Return the folder and metadata of the latest committed version at ``path``."""
    record = CommitLog(spark, f"{path}/commits").latest().record
    if not record:
        raise FileNotFoundError(f"No saved model at {path}")
    return f"{path}/versions/{record['version']}", record["details"]


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the current version of a model saved as a single MLlib pipeline."""
    return PipelineModel.load(get_current_version(spark, path)[0])


def get_reports_folder(spark: SparkSession, path: str) -> OutputFolder:
    """Return the reports folder for the most recently trained model at ``path``."""
    return OutputFolder(spark, f"{path}/reports")
