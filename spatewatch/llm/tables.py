"""Corpus table schemas and reader, and the train/holdout split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set; false for a null id."""
    return _fold_id().eqNullSafe(0)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training rows: those whose ``doc_id`` is neither null nor held out."""
    return df.filter(_fold_id() != 0)


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
