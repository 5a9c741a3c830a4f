"""Predefined reports that run each corpus operator on a full table with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.limits import repartition_scan
from spatewatch.llm.decontamination import with_benchmark_matches
from spatewatch.llm.host_quality import METRIC_COLUMNS, with_quality_flags
from spatewatch.llm.language import fit_language_model, with_language
from spatewatch.llm.line_dedup import remove_cross_site_lines
from spatewatch.llm.packing import pack_documents
from spatewatch.llm.pii.candidates import STRICT_KINDS
from spatewatch.llm.pii.examples import generate_synthetic_examples
from spatewatch.llm.pii.model import fit_span_model
from spatewatch.llm.pii.redaction import with_pii_redaction
from spatewatch.llm.repeated_spans import RepeatSettings, remove_repeated_spans
from spatewatch.llm.simhash import with_near_duplicate_groups
from spatewatch.llm.site_templates import with_main_text
from spatewatch.llm.tables import held_out, read_table, filter_training_rows
from spatewatch.llm.tokens import resolve_tokenizer_path
from spatewatch.llm.toxicity import fit_toxicity_model, with_toxicity


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words in benchmark 10-grams, and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_benchmark_matches(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and whether it passes the filter."""
    base_rules = F.lit(["too_short", "repetitive"])
    return with_quality_flags(_read_documents(spark, data_dir), keep_text=False).select(
        "doc_id",
        *METRIC_COLUMNS,
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines shared by ten or more sources."""
    cleaned = remove_cross_site_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = fit_language_model(
        filter_training_rows(read_table(spark, data_dir, "documents"))
    )
    return with_language(_read_documents(spark, data_dir), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, excluding the site template and other boilerplate."""
    return with_main_text(
        repartition_scan(read_table(spark, data_dir, "pages"))
    ).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_template_subtrees",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component.

    Fingerprints are connected when their Hamming distance is at most three.
    """
    return with_near_duplicate_groups(
        _read_documents(spark, data_dir), keep_text=False
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "is_representative",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 400-byte substrings and a hash of the rest.

    Repeated passages of over 50 words are counted separately, even if too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    zero = F.lit(0).cast("bigint")
    n_bytes = F.col("n_bytes").cast("bigint")
    passage_bytes = F.aggregate(
        "passages", zero, lambda acc, x: acc + x["end"] - x["start"]
    )
    return remove_repeated_spans(docs, RepeatSettings(passage_words=51)).select(
        "doc_id",
        n_bytes,
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _array_size("passages").alias("n_passages"),
        passage_bytes.alias("n_passage_bytes"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's checksum and position in a packed 2,048-token sequence."""
    return pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strict PII span counts and hash, and all spans as kind:start:end."""
    model = fit_span_model(generate_synthetic_examples(spark))
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return _array_size(
            F.filter(strict_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return with_pii_redaction(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, "documents"))


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(formatted, ",")
