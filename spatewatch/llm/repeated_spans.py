"""Exact substring deduplication using a distributed suffix array.

Two suffixes match only if their first ``window`` bytes are equal, in which case they have the same
minimizer. Bucketing the corpus' suffixes by minimizer therefore colocates every matching pair and
lets a run of consecutive suffixes be shuffled as a single text segment:

1. Runs are represented by narrow metadata rows. A bucket with a single run cannot contain a
   repeat, so its bytes are never shuffled. Identical segments are shuffled once with a copy count,
   or skipped if every segment in their bucket is duplicated, as sorting cannot change that result.
2. Each bucket's suffixes are sorted by the difference-cover algorithm: sort the sampled triples,
   recurse on their ranks, and merge in the remaining suffixes.
3. A suffix is a repeat if it has duplicates or shares a ``window``-byte prefix with an adjacent
   suffix in sorted order.

A bucket too large for one sort, such as one skewed by a very common line, is split once using
minimizers of longer substrings. Buckets that are still oversized are not sorted: Spark counts their
full windows, treating a run of one repeated byte as a single window with many copies. The result
is exact; no data is sampled.

A repeated passage of many short words can be shorter than the byte window. Optionally, word-level
suffixes go through the same steps alongside the byte-level ones, in rows flagged ``by_word``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.limits import get_parallelism
from spatewatch.llm.batches import (
    Words,
    sizes_to_offsets,
    slice_by_size,
    find_true_runs,
    rebatch_by_key,
)
from spatewatch.llm.columns import (
    let,
    prepare_hash_join_side,
    text_key,
    to_utf8_bytes,
    with_lookup,
    remove_spans,
)
from spatewatch.llm.difference_cover import suffix_array
from spatewatch.llm.minimizers import (
    WHITESPACE_TABLE,
    RUNS_SCHEMA,
    split_byte_runs,
    split_word_runs,
)
from spatewatch.storage.scratch import early_shuffle_cleanup, materialize

# Small buckets are sorted together, up to a batch size that still fits in the CPU cache.
SORT_BATCH_BYTES = 1 << 16

# Approximate bytes per task when splitting oversized buckets into runs.
SPLIT_BATCH_BYTES = 1 << 24


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for detecting repeats of at least ``window`` bytes.

    ``bucket_bytes`` affects performance only. If ``passage_words`` is set, repeated passages of
    at least that many words are also reported.
    """

    window: int = 400
    bucket_bytes: int = 1 << 20
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.window < 3:
            raise ValueError("The window must have at least 3 bytes")
        if self.passage_words is not None and self.passage_words < 2:
            raise ValueError("A passage must have at least 2 words")

    def gram_lengths(self) -> list[int]:
        """Return the minimizer n-gram lengths used to build buckets and then split them.

        Windows in a bucket differ only outside their shared substring, and splitting reduces that
        variable part to an eighth. The last level uses full windows: after a second split, runs
        would contain so few windows that their bytes would cost more than one row per window.
        """
        shortest = self.window // 3
        return sorted(
            {shortest, self.window - (self.window - shortest) // 8, self.window}
        )


def remove_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document;
    matches never cross document boundaries. Adds ``n_bytes``, ``spans`` (the maximal removed ranges
    as UTF-8 byte ``start`` and exclusive ``end``) and ``kept_bytes``. ``text`` is replaced by the
    decoded ``kept_bytes``, with U+FFFD for any character split by a span boundary.

    Texts shorter than the window are unchanged; null is treated as empty and stays null. Duplicate
    rows count as repeats of one another, so all their bytes are removed.

    If ``passage_words`` is set, an extra ``passages`` column holds the byte ranges covered by
    repeated windows of that many words. Words are split on ASCII whitespace, ignoring its type and
    length. Passages are detected on the input text and do not affect what is removed.
    """
    strings = docs.select(
        text_key().alias("key"),
        to_utf8_bytes("text").alias("data"),
        F.lit(1).cast("long").alias("copies"),
        F.lit(True).alias("by_byte"),
        F.lit(settings.passage_words is not None).alias("by_word"),
    )
    with early_shuffle_cleanup(docs.sparkSession):
        gram, *longer_grams = settings.gram_lengths()
        runs = _filter_candidate_runs(_materialize_runs(strings, gram, settings))
        ranges = _find_repeated_ranges(strings, runs, longer_grams, settings).distinct()
        by_word = F.col("by_word")
        aggs = _collect_ranges(~by_word).alias("spans"), _collect_ranges(by_word).alias(
            "passages"
        )
        removals = prepare_hash_join_side(
            _merge_ranges(ranges).groupBy("key").agg(*aggs), "spans"
        )

    def derive_columns(removal: Column) -> dict[str, Column]:
        spans = F.coalesce(removal["spans"], F.array())
        data = to_utf8_bytes("text")
        kept_bytes = remove_spans(data, spans)
        columns = {"n_bytes": F.length(data), "spans": spans, "kept_bytes": kept_bytes}
        if settings.passage_words:
            columns["passages"] = F.coalesce(removal["passages"], F.array())
        return columns

    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    annotated = with_lookup(docs, text_key(), removals, derive_columns)
    return annotated.withColumn(
        "text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    )


def _collect_ranges(condition: Column) -> Column:
    """Aggregate ``start`` and ``end`` of the rows matching ``condition`` into a sorted array."""
    return F.sort_array(F.collect_list(F.when(condition, F.struct("start", "end"))))


def _find_repeated_ranges(
    strings: DataFrame,
    runs: DataFrame,
    longer_grams: list[int],
    settings: RepeatSettings,
) -> DataFrame:
    """Return the ranges (``key``, ``by_word``, ``start``, ``end``) of repeated windows.

    Ranges may overlap. Strings with multiple ``copies`` are repeated in full and are omitted.
    """
    origins = _deduplicate_segments(runs)
    unresolved = _find_unresolved_buckets(origins, settings.bucket_bytes)
    is_oversized = F.col("crowded")
    segments = _fetch_segments(strings, origins.join(unresolved, "minimizer"))

    sort_buckets = partial(_sort_buckets, settings=settings)
    repeats = (
        segments.filter(~is_oversized)
        .repartition("minimizer")
        .sortWithinPartitions("minimizer")
        .mapInArrow(sort_buckets, "key binary, start int, end int")
    )
    if n_bytes := unresolved.filter(is_oversized).agg(F.sum("n_bytes")).first()[0]:
        n_partitions = max(
            get_parallelism(strings.sparkSession),
            math.ceil(n_bytes / SPLIT_BATCH_BYTES),
        )
        by_byte = (~F.col("by_word")).alias("by_byte")
        to_split = segments.filter(is_oversized).select(
            "key", "data", "copies", by_byte, "by_word"
        )
        oversized_ranges = _process_oversized_buckets(
            to_split.repartition(n_partitions), longer_grams, settings
        )
        repeats = repeats.unionByName(_merge_ranges(oversized_ranges).drop("by_word"))

    duplicates = origins.filter(F.col("copies") > 1).select("digest", F.lit(0), "size")
    repeats = prepare_hash_join_side(
        repeats.union(duplicates).toDF("digest", "first", "beyond"), "repeats"
    )
    occurrences = runs.filter(F.col("copies") == 1).join(repeats, "digest")
    return occurrences.select(
        "key",
        "by_word",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("beyond")).alias("end"),
    )


def _process_oversized_buckets(
    segments: DataFrame, grams: list[int], settings: RepeatSettings
) -> DataFrame:
    """Return the ranges covered by repeated windows in the segments of oversized buckets."""
    gram, *longer_grams = grams
    if not longer_grams:
        return _find_recurring_windows(segments, settings)
    segments = materialize(segments, "crowded")
    return _find_repeated_ranges(
        segments, _materialize_runs(segments, gram, settings), longer_grams, settings
    )


def _find_recurring_windows(strings: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the range of each run of identical windows whose total count exceeds one."""
    split_runs = partial(_split_runs, gram=settings.window, settings=settings)
    runs = materialize(
        strings.mapInArrow(split_runs, RUNS_SCHEMA).drop("minimizer", "periodic"),
        "windows",
    )
    totals = runs.groupBy("digest").agg(F.sum("copies").alias("copies"))
    recurring = prepare_hash_join_side(
        totals.filter(F.col("copies") > 1).select("digest"), "recurring"
    )
    return runs.join(recurring, "digest", "left_semi").select(
        "key", "by_word", "start", (F.col("start") + F.col("size")).alias("end")
    )


def _materialize_runs(
    strings: DataFrame, gram: int, settings: RepeatSettings
) -> DataFrame:
    split_runs = partial(_split_runs, gram=gram, settings=settings)
    return materialize(strings.mapInArrow(split_runs, RUNS_SCHEMA), "runs")


def _split_runs(
    batches: Iterator[pa.RecordBatch], gram: int, settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    """Split strings into runs ``by_byte``, ``by_word`` or both, scaling ``gram`` to the window."""
    for batch in batches:
        yield from split_byte_runs(
            [batch.filter(batch["by_byte"])], settings.window, gram
        )
        if n_words := settings.passage_words:
            word_gram = max(1, n_words * gram // settings.window)
            yield from split_word_runs(
                [batch.filter(batch["by_word"])], n_words, word_gram
            )


def _may_contain_repeat() -> Column:
    """Build the ``shared`` aggregate: true if a bucket has multiple runs or a periodic run."""
    return (F.sum(F.col("copies") + F.col("periodic").cast("int")) > 1).alias("shared")


def _filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose bucket may contain a repeat. In a full corpus, these are the minority."""
    candidate_buckets = (
        runs.groupBy("minimizer")
        .agg(_may_contain_repeat())
        .filter("shared")
        .drop("shared")
    )
    candidate_runs = runs.join(
        prepare_hash_join_side(candidate_buckets, "buckets"), "minimizer", "left_semi"
    )
    return materialize(candidate_runs, "shared-runs")


def _deduplicate_segments(runs: DataFrame) -> DataFrame:
    """Return one source location and the total ``copies`` for each distinct segment."""
    distinct = runs.groupBy("minimizer", "digest", "size", "periodic", "by_word").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("origin")
    )
    return materialize(distinct.select("*", "origin.*").drop("origin"), "origins")


def _find_unresolved_buckets(origins: DataFrame, bucket_bytes: int) -> DataFrame:
    """Find buckets where a unique segment may contain a repeat; flag oversized ones ``crowded``."""
    buckets = origins.groupBy("minimizer").agg(
        F.sum("size").alias("n_bytes"),
        F.min("copies").alias("fewest"),
        _may_contain_repeat(),
    )
    unresolved = buckets.filter(F.col("shared") & (F.col("fewest") == 1))
    is_oversized = (F.col("n_bytes") > bucket_bytes).alias("crowded")
    return materialize(
        unresolved.select("minimizer", "n_bytes", is_oversized), "undecided"
    )


def _fetch_segments(strings: DataFrame, origins: DataFrame) -> DataFrame:
    """Fetch each segment once, keyed by digest. A hash join avoids sorting ``strings``."""
    request = F.struct(
        "start", "size", "minimizer", "digest", "copies", "crowded", "by_word"
    )
    requests = origins.groupBy("key").agg(F.collect_list(request).alias("requests"))

    def extract_segment(data: Column, spec: Column) -> Column:
        return F.struct(
            spec["minimizer"].alias("minimizer"),
            spec["digest"].alias("key"),
            F.substring(data, spec["start"] + 1, spec["size"]).alias("data"),
            spec["copies"].alias("copies"),
            spec["crowded"].alias("crowded"),
            spec["by_word"].alias("by_word"),
        )

    segments = let(
        F.col("data"),
        lambda data: F.transform("requests", lambda r: extract_segment(data, r)),
    )
    fetched = strings.join(prepare_hash_join_side(requests, "requests"), "key").select(
        F.inline(segments)
    )
    fetched = materialize(fetched, "segments")
    is_unique = F.col("copies") == 1
    return fetched.filter(is_unique).union(fetched.filter(~is_unique).distinct())


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "minimizer"):
        if len(byte_batch := batch.filter(pc.invert(batch["by_word"]))):
            yield _sort_batch(byte_batch, _find_byte_repeats, settings.window)
        if len(word_batch := batch.filter(batch["by_word"])):
            yield _sort_batch(word_batch, _find_word_repeats, settings.passage_words)


def _sort_batch(
    batch: pa.RecordBatch, find_repeats: Callable, window: int
) -> pa.RecordBatch:
    segments = batch["data"].to_pylist()
    bucket_offsets = sizes_to_offsets(
        np.unique_counts(batch["minimizer"].to_numpy()).counts
    )
    bucket_sizes = np.diff(
        sizes_to_offsets([len(segment) for segment in segments])[bucket_offsets]
    )
    copies, repeats = batch["copies"].to_numpy(), []
    for buckets in slice_by_size(bucket_sizes.tolist(), SORT_BATCH_BYTES):
        rows = slice(bucket_offsets[buckets.start], bucket_offsets[buckets.stop])
        segment_idx, starts, ends = find_repeats(segments[rows], copies[rows], window)
        repeats.append(np.stack([segment_idx + rows.start, starts, ends]))
    segment_idx, starts, ends = np.hstack(repeats).astype(np.int32)
    return pa.record_batch(
        {"key": batch["key"].take(segment_idx), "start": starts, "end": ends}
    )


def _find_byte_repeats(
    segments: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each repeated range in single-copy segments."""
    offsets = sizes_to_offsets([len(segment) for segment in segments])
    data = np.frombuffer(b"".join(segments), np.uint8)
    segment_idx, starts, ends = _find_repeats(data, offsets, copies, window)
    return segment_idx, starts - offsets[segment_idx], ends - offsets[segment_idx]


def _find_word_repeats(
    segments: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Like ``_find_byte_repeats``, but for word windows, with one symbol per distinct word."""
    words = Words.of(segments, WHITESPACE_TABLE)
    segment_idx, starts, ends = _find_repeats(
        words.numbered()[0], words.bounds, copies, window
    )
    return segment_idx, words.starts[starts], words.ends()[ends - 1]


def _find_repeats(
    symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each repeat's segment index and range in ``symbols``; ``offsets`` delimit segments."""
    sizes = np.diff(offsets)
    suffixes = suffix_array(symbols.astype(np.int64) + 1)
    suffixes = suffixes[suffixes + window <= np.repeat(offsets[1:], sizes)[suffixes]]

    is_repeated = np.zeros(len(symbols), bool)
    windows = sliding_window_view(symbols, window)
    chunk_size = max(1, 4 * SORT_BATCH_BYTES // window)
    for chunk_start in range(0, len(suffixes), chunk_size):
        adjacent = suffixes[chunk_start : chunk_start + chunk_size + 1]
        prefixes = windows[adjacent]
        is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[adjacent[1:][is_equal]] = is_repeated[adjacent[:-1][is_equal]] = (
            True
        )

    starts, ends = find_true_runs(is_repeated & np.repeat(copies == 1, sizes))
    segment_idx = np.searchsorted(offsets, starts, side="right") - 1
    return segment_idx, starts, ends + window - 1


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each (``key``, ``by_word``) group."""
    window_spec = Window.partitionBy("key", "by_word").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.distinct()
        .repartition("key")
        .withColumn("opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(running_window))
        .groupBy("key", "by_word", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )
