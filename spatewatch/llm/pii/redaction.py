"""Annotate and redact PII spans in documents."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.llm.columns import (
    split_around_spans,
    prepare_hash_join_side,
    text_key,
    with_lookup,
)
from spatewatch.llm.pii.candidates import KINDS, find_candidate_spans
from spatewatch.llm.pii.model import SpanModel

# Text is sliced as UTF-32, which allows constant-time indexing by code point.
CODE_POINT_BYTES = 4


def with_pii_redaction(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with PII replaced by tags such as ``[EMAIL]``.

    Each span has ``kind``, ``start`` and exclusive ``end`` in code points, a ``strict`` flag and a
    ``probability``. Spans are sorted by start, then by kind in ``KINDS`` order. All strict spans
    are included; a span selected only by the model is omitted if another span contains it.
    Overlapping spans are redacted together and tagged with the kind of the first.

    Null or empty text has no spans and is unchanged. Duplicate rows are preserved.
    """
    selected = model.select(find_candidate_spans(docs))
    spans_by_text = prepare_hash_join_side(
        _aggregate_spans_by_text(selected), "personal-data"
    )

    def derive_columns(match: Column) -> dict[str, Column]:
        spans = F.transform(match["spans"], lambda span: span.dropFields("order"))
        redacted = F.when(match.isNotNull(), _redact_text(match["cuts"])).otherwise(
            F.col("text")
        )
        return {"spans": F.coalesce(spans, F.array()), "redacted": redacted}

    return with_lookup(docs, text_key(), spans_by_text, derive_columns)


def _aggregate_spans_by_text(selected: DataFrame) -> DataFrame:
    """Collect each text's ``spans`` and the disjoint UTF-32 byte ranges (``cuts``) covering them."""
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reach")
    preceding_window = Window.partitionBy("key").orderBy(
        start, end.desc(), F.desc("strict"), "generator"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    selected = selected.withColumn(
        "reach", F.coalesce(F.max(end).over(preceding_window), F.lit(0))
    )

    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("order")
    span = F.struct(start, kind_order, end, "kind", "strict", "probability")
    redaction = F.struct(
        (F.greatest(start, prev_max_end) * CODE_POINT_BYTES).alias("start"),
        (end * CODE_POINT_BYTES).alias("end"),
        F.when(start >= prev_max_end, F.format_string("[%s]", F.upper("kind"))).alias(
            "tag"
        ),
    )
    return selected.groupBy("key").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("strict") | (end > prev_max_end), span))
        ).alias("spans"),
        F.sort_array(F.collect_list(F.when(end > prev_max_end, redaction))).alias(
            "cuts"
        ),
    )


def _redact_text(redactions: Column) -> Column:
    def append_tag(segment: Column, redaction: Column) -> Column:
        # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        decoded = F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")
        return F.concat_ws("", decoded, redaction["tag"])

    segments = F.zip_with(
        split_around_spans(F.encode("text", "UTF-32"), redactions),
        redactions,
        append_tag,
    )
    return F.array_join(segments, "")
