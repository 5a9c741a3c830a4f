"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All
stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.limits import repartition_scan
from spatewatch.llm.decontamination import decontaminate
from spatewatch.llm.language import fit_language_model, filter_known_languages
from spatewatch.llm.line_dedup import drop_cross_site_lines
from spatewatch.llm.packing import pack_documents
from spatewatch.llm.simhash import drop_near_duplicates
from spatewatch.llm.tables import read_table, filter_training_rows
from spatewatch.llm.tokens import resolve_tokenizer_path
from spatewatch.storage.scratch import early_shuffle_cleanup, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_known_languages(
        repartition_scan(docs), fit_language_model(filter_training_rows(docs))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping boilerplate-only text in a single source."""
    return _with_char_count(drop_cross_site_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(repartition_scan(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    return _with_char_count(
        decontaminate(repartition_scan(docs), read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, pack the chunks into sequences and add a checksum per chunk."""
    return pack_documents(repartition_scan(docs), resolve_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with early_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
