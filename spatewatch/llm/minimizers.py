"""Split strings into runs of sliding windows that share a minimizer (Roberts et al., 2004).

A window's minimizer is the minimum hash of its fixed-length n-grams. It depends only on the
window's bytes, so identical windows have the same minimizer at any position, and adjacent windows
usually share one. The same applies when windows and n-grams are measured in words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spatewatch.llm.batches import (
    WHITE_SPACE,
    Words,
    make_normalization_table,
    sizes_to_offsets,
    slice_by_size,
)

RUNS_SCHEMA = (
    "key binary, copies bigint, start int, size int, minimizer bigint, digest binary, "
    "periodic boolean, by_word boolean"
)

# Long strings are processed in chunks of this many windows, which also caps the run length.
MAX_RUN_WINDOWS = 1 << 14
BLOCK_BYTES = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15

WHITESPACE_TABLE = make_normalization_table(WHITE_SPACE, lower_case=False)

# Separate seed so that a word run and a byte run over the same bytes get different digests.
WORD_SEED = 1


def split_byte_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield run metadata, without the raw bytes, for rows of ``key``, ``data`` and ``copies``.

    Every window belongs to exactly one run. ``start`` and ``size`` give the byte range covered
    by a run's windows, and ``digest`` is the hash of those bytes. Unless a run is flagged
    ``periodic``, its windows are all distinct.

    If ``gram`` equals ``window``, all windows in a run are identical. ``digest`` is then the hash
    of that single window, and ``copies`` counts each of its occurrences.
    """
    hasher = _NgramHasher(gram, max(BLOCK_BYTES, MAX_RUN_WINDOWS + window))
    for batch in batches:
        strings = batch["data"].to_pylist()
        chunks = [
            (row, start, min(len(data) - start, MAX_RUN_WINDOWS + window - 1))
            for row, data in enumerate(strings)
            for start in range(0, len(data) - window + 1, MAX_RUN_WINDOWS)
        ]
        run_batches = []
        for block in slice_by_size((size for _, _, size in chunks), BLOCK_BYTES):
            data = b"".join(
                strings[row][start : start + size] for row, start, size in chunks[block]
            )
            run_batches.append(
                _describe_runs(batch, data, np.array(chunks[block]), window, hasher)
            )
        if run_batches:
            yield pa.concat_batches(run_batches)


def split_word_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield run metadata like ``split_byte_runs``, with ``window`` and ``gram`` measured in words.

    ``start`` and ``size`` are still in bytes. If ``gram`` equals ``window``, each window is its
    own run, and ``digest`` is the hash of its words with whitespace normalized.
    """
    for batch in batches:
        strings = batch["data"].to_pylist()
        run_batches = []
        for block in slice_by_size(map(len, strings), BLOCK_BYTES):
            words = Words.of(strings[block], WHITESPACE_TABLE)
            if words.counts().max() >= window:
                run_batches.append(
                    _describe_word_runs(
                        batch[block], strings[block], words, window, gram
                    )
                )
        if run_batches:
            yield pa.concat_batches(run_batches)


class _NgramHasher:
    """Computes polynomial rolling hashes, modulo 2 ** 64, of all n-grams of a fixed length."""

    def __init__(self, gram: int, max_length: int) -> None:
        self.gram = gram
        self._powers = np.full(max_length, HASH_BASE, np.uint64).cumprod()
        inverse = np.full(max_length, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        self._inverse_powers = inverse.cumprod() * np.uint64(HASH_BASE)

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        return (hashes * self._inverse_powers[: len(hashes)]).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _describe_runs(
    batch: pa.RecordBatch,
    data: bytes,
    chunks: np.ndarray,
    window: int,
    hasher: _NgramHasher,
) -> pa.RecordBatch:
    """Build run metadata for ``data``, the concatenation of the (row, start, size) ``chunks``."""
    rows, chunk_starts, sizes = chunks.T
    chunk_offsets = sizes_to_offsets(sizes)
    minimizers = _sliding_minimum(
        hasher(np.frombuffer(data, np.uint8)), window - hasher.gram + 1
    )
    gram_is_window = hasher.gram == window
    changes = (
        _window_changes(data, window)
        if gram_is_window
        else minimizers[1:] != minimizers[:-1]
    )
    is_run_start = np.append(True, changes)
    is_run_start[chunk_offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    chunk_ids = np.searchsorted(chunk_offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)) + window - 1,
        chunk_offsets[chunk_ids + 1],
    )
    has_full_window = ends - starts >= window
    starts, ends, chunk_ids = (
        starts[has_full_window],
        ends[has_full_window],
        chunk_ids[has_full_window],
    )

    segments = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    copies = batch["copies"].to_numpy()[rows[chunk_ids]]
    if gram_is_window:
        segments = [segment[:window] for segment in segments]
        copies = copies * (ends - starts - window + 1)
    return pa.record_batch(
        {
            "key": batch["key"].take(rows[chunk_ids]),
            "copies": copies,
            "start": (
                chunk_starts[chunk_ids] + starts - chunk_offsets[chunk_ids]
            ).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "minimizer": minimizers[starts],
            "digest": pa.array(
                [xxh3_128_digest(segment) for segment in segments], pa.binary()
            ),
            "periodic": [
                _may_repeat(segment, len(segment) - window, window)
                for segment in segments
            ],
            "by_word": np.zeros(len(segments), bool),
        }
    )


def _describe_word_runs(
    batch: pa.RecordBatch, strings: list[bytes], words: Words, window: int, gram: int
) -> pa.RecordBatch:
    """Build run metadata from ``words``, the tokenized form of the batch's ``strings``."""
    symbols = np.fromiter(map(xxh3_64_intdigest, words.spaced.split()), np.uint64)
    minimizers = _sliding_minimum(
        _NgramHasher(gram, len(symbols))(symbols), window - gram + 1
    )
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1]) | (gram == window)
    word_rows = words.owners()[: len(is_run_start)]
    is_run_start |= (
        np.arange(len(is_run_start)) - words.bounds[word_rows]
    ) % MAX_RUN_WINDOWS == 0
    start_words = np.flatnonzero(is_run_start)
    rows = word_rows[start_words]
    end_words = np.minimum(
        np.append(start_words[1:], len(is_run_start)) + window - 1,
        words.bounds[rows + 1],
    )
    has_full_window = end_words - start_words >= window
    start_words = start_words[has_full_window]
    end_words = end_words[has_full_window]
    rows = rows[has_full_window]

    starts = words.starts[start_words]
    ends = words.ends()[end_words - 1]
    offsets = words.offsets[
        np.stack(
            [start_words, end_words - window, start_words + window, end_words], axis=1
        )
    ]
    digests, periodic = [], []
    for row, start, end, run_offsets in zip(
        rows.tolist(), starts.tolist(), ends.tolist(), offsets.tolist()
    ):
        run_start, last_window_start, first_window_end, run_end = run_offsets
        normalized = words.spaced[run_start:run_end]
        segment = normalized if gram == window else strings[row][start:end]
        digests.append(xxh3_128_digest(segment, WORD_SEED))
        periodic.append(
            _may_repeat(
                normalized, last_window_start - run_start, first_window_end - run_start
            )
        )
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "copies": batch["copies"].take(rows),
            "start": starts.astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "minimizer": minimizers[start_words],
            "digest": pa.array(digests, pa.binary()),
            "periodic": periodic,
            "by_word": np.ones(len(rows), bool),
        }
    )


def _window_changes(data: bytes, window: int) -> np.ndarray:
    """Flag windows that differ from the next; the two match only if both repeat a single byte."""
    values = np.frombuffer(data, np.uint8)
    cumulative_changes = sizes_to_offsets(values[1:] != values[:-1])
    return cumulative_changes[window:] != cumulative_changes[:-window]


def _may_repeat(segment: bytes, last_window_start: int, first_window_end: int) -> bool:
    """Check whether the segment may contain duplicate windows.

    If two windows are identical, the bytes shared by all windows must recur at a later offset.
    """
    return (
        segment.find(segment[last_window_start:first_window_end], last_window_start + 1)
        >= 0
    )
