"""Utilities for processing a task's Arrow batches in slices of bounded size.

Vectorized code needs tens of bytes of memory per byte of text. With slicing, a task's memory
usage depends on the slice size or its longest text rather than on the partition size.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.llm.columns import to_utf8_bytes

SLICE_BYTES = 1 << 20
SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def slice_by_size(sizes: Iterable[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    start = end = current_size = 0
    for size in sizes:
        if end > start and current_size + size > max_size:
            yield slice(start, end)
            start, current_size = end, 0
        end += 1
        current_size += size
    if end > start:
        yield slice(start, end)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, row_overhead_bytes: int = 0
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on each slice of a batch.

    Texts are passed as a list of UTF-8 bytes, with nulls as empty bytes, and other columns as
    Arrow arrays. ``row_overhead_bytes`` is added to each row's text length when sizing slices.
    The UDF is marked nondeterministic only to stop Spark from evaluating it twice when a filter
    uses its result.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        sizes = pc.binary_length(texts).to_numpy() + row_overhead_bytes
        results = [
            func(
                texts[row_slice].to_pylist(),
                *(column[row_slice] for column in other_columns)
            )
            for row_slice in slice_by_size(sizes.tolist(), SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda text, *other_columns: udf(to_utf8_bytes(text), *other_columns)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def make_normalization_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """Word tokens for a batch of texts, in their original order."""

    spaced: bytes  # all words, each followed by one space
    offsets: (
        np.ndarray
    )  # word i and its trailing space are spaced[offsets[i]:offsets[i + 1]]
    bounds: np.ndarray  # text t contains words bounds[t] through bounds[t + 1] - 1
    starts: np.ndarray  # start byte offset of each word within its source text

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        """Tokenize texts by applying ``translation_table`` and splitting on spaces."""
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        keep_mask = data != SPACE
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            data[keep_mask].tobytes(),
            sizes_to_offsets(ends - starts + 1),
            bounds,
            relative_starts,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def ends(self) -> np.ndarray:
        """Return the exclusive end byte offset of each word within its source text."""
        return self.starts + np.diff(self.offsets) - 1

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words. Return indices and the vocabulary, with trailing spaces."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.spaced)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
