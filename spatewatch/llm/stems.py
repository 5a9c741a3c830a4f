"""Word prefix (stem) features that let a classifier recognise all inflections of a word.

A feature is a stem's 64-bit hash. Its lowest bit is 0 for "present" and 1 for "occurs more than
once".
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spatewatch.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    make_normalization_table,
    sizes_to_offsets,
)

NORMALIZATION_TABLE = make_normalization_table(ASCII_NON_ALPHANUMERIC, lower_case=True)

# A word's stems are its proper prefixes of these byte lengths, followed by the word itself.
STEM_BYTES = (3, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_stem_features(
    texts: list[bytes], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel text index and feature arrays, limited to ``vocabulary`` stems if given."""
    words = Words.of(
        [text.decode(errors="replace").casefold().encode() for text in texts],
        NORMALIZATION_TABLE,
    )
    word_ids, distinct_words = words.numbered()
    stems = _hash_stems(words, word_ids, len(distinct_words))
    known_stems = pc.unique(stems.ravel() if vocabulary is None else vocabulary & ~1)
    stem_ids = (
        pc.index_in(stems.ravel(), known_stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(stems.shape)
    )
    stem_ids = np.where(np.diff(stems, prepend=1) != 0, stem_ids, -1)

    matched_positions = np.flatnonzero((stem_ids >= 0).any(axis=1)[word_ids])
    matched_ids = stem_ids[word_ids[matched_positions]]
    pairs, counts = np.unique_counts(
        (words.owners()[matched_positions, None] << 32 | matched_ids)[matched_ids >= 0]
    )
    rows = pairs >> 32
    features = known_stems.to_numpy()[pairs & 0xFFFFFFFF]
    return np.append(rows, rows[counts > 1]), np.append(
        features, features[counts > 1] | 1
    )


def feature_columns(texts: list[bytes], vocabulary: np.ndarray) -> pa.ListArray:
    """Return the sorted vocabulary indices of the features present in each text."""
    rows, features = extract_stem_features(texts, vocabulary)
    columns = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, columns[np.lexsort([columns, rows])])


def _hash_stems(words: Words, word_ids: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return one row of stem hashes per distinct word, right-padded with the full word's hash."""
    word_positions = np.empty(n_distinct, np.int64)
    word_positions[word_ids] = np.arange(len(word_ids))
    starts = words.offsets[word_positions]
    sizes = words.offsets[word_positions + 1] - starts - 1

    data = np.frombuffer(words.spaced, np.uint8)
    hashes = np.zeros(n_distinct, np.uint64)
    stems = []
    active_ids = np.arange(n_distinct)
    for prefix_len in range(1, STEM_BYTES[-1] + 1):
        active_ids = active_ids[sizes[active_ids] >= prefix_len]
        mixed = (
            hashes[active_ids] + data[starts[active_ids] + prefix_len - 1]
        ) * HASH_MULTIPLIER
        hashes[active_ids] = mixed ^ mixed >> 32
        if prefix_len in STEM_BYTES:
            stems.append(
                np.where(sizes > prefix_len, hashes, ~hashes).view(np.int64) & ~1
            )
    return np.column_stack(stems)
