"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

# Bits per symbol or rank, so that three can be packed into one sort key.
SYMBOL_BITS = 21
MAX_LENGTH = (1 << SYMBOL_BITS) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols must be in ``[1, MAX_LENGTH]``."""
    n = len(symbols)
    if n > MAX_LENGTH:
        raise ValueError(f"Cannot sort more than {MAX_LENGTH} suffixes at once")
    if n <= 1:
        return np.arange(n)
    text = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)
    return _merge_remaining(text, _sort_sample(text, n), n)


def _sort_sample(text: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by triple, recursing on ranks to break ties.

    Position n is included in the first half when n mod 3 is 1, so that this half always ends in a
    padded triple and comparisons never cross into the second half.
    """
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _pack_sort_key(text[:-2], text[1:-1], text[2:])[sample]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sample)
        ranks[order] = sorted_ranks
        order = suffix_array(ranks)
    return sample[order]


def _merge_remaining(text: np.ndarray, sample: np.ndarray, n: int) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample.

    Any two suffixes reach sampled positions within two symbols and can then be compared by rank.
    """
    ranks = np.zeros_like(text)
    ranks[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pack_sort_key(text[:-1], ranks[1:])
    triple_keys = _pack_sort_key(text[:-2], text[1:-1], ranks[2:])

    sample = sample[sample < n]
    is_mod1 = sample % 3 == 1
    mod0_suffixes = 3 * np.argsort(pair_keys[0:n:3])
    n_smaller = np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[mod0_suffixes])
    n_smaller += np.searchsorted(
        triple_keys[sample[~is_mod1]], triple_keys[mod0_suffixes]
    )
    return np.insert(sample, n_smaller, mod0_suffixes)


def _pack_sort_key(key: np.ndarray, *components: np.ndarray) -> np.ndarray:
    for component in components:
        key = key << SYMBOL_BITS | component
    return key
