"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spatewatch.llm.batches import WHITE_SPACE, Words, make_normalization_table

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
NORMALIZATION_TABLE = make_normalization_table(WHITE_SPACE, lower_case=False)

MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 256

# Punctuation that is split from a preceding ASCII letter, so that "word," and "word." reuse the
# cache entry for "word". BYTE_CLASSES maps letters to 1 and this punctuation to 2.
PUNCTUATION = b"!#$%&*,.:;?"
BYTE_CLASSES = bytes(
    1 if chr(byte) in string.ascii_letters else 2 * (byte in PUNCTUATION)
    for byte in range(256)
)

# Used to check that a tokenizer ignores case and whitespace and splits on PUNCTUATION itself.
PROBE_TEXT = " One  two,\tthree\n\n(4)\vfive's\fsix.\r\n" + "x".join(
    f" {PUNCTUATION.decode()} "
)


def resolve_tokenizer_path(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without truncation or added special tokens.

    A tokenizer that ignores case and whitespace and uses an end-of-word suffix encodes words
    independently of context, so each distinct word is encoded once and cached. Any other
    tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = _to_binary_array([])
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
            probe = [PROBE_TEXT.encode()]
            self._by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, texts: list[bytes]) -> list[bytes]:
        if len(self._words) > MAX_CACHED_WORDS:
            # Evict the newest entries: the words cached first tend to be the most frequent.
            oldest = slice(MAX_CACHED_WORDS // 2)
            self._words, self._ids = self._words[oldest], self._ids[oldest]
        words = Words.of(
            [_separate_punctuation(text) for text in texts], NORMALIZATION_TABLE
        )
        indices, distinct = words.numbered()
        is_alpha = pc.utf8_is_alpha(
            pc.ascii_rtrim(distinct.cast(pa.large_string()), " ")
        )
        lowercased = pc.ascii_lower(distinct.view(pa.large_string())).view(
            distinct.type
        )
        ids = self._ids_of(pc.if_else(is_alpha, lowercased, distinct), is_alpha).take(
            indices
        )
        _, offsets, data = ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[words.bounds].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(text_offsets)]

    def _ids_of(self, words: pa.Array, is_alpha: pa.Array) -> pa.Array:
        """Return each word's token ids, caching misses. ``is_alpha`` flags letter-only words."""
        is_hit = pc.is_in(self._words, words)
        cached_words = self._words.filter(is_hit)
        cached_ids = self._ids.filter(is_hit)
        is_miss = pc.invert(pc.is_in(words, cached_words))
        new_words, new_ids = [], []
        for mask, encode in (
            (is_alpha, self._together),
            (pc.invert(is_alpha), self._singly),
        ):
            distinct = words.filter(pc.and_(is_miss, mask)).unique()
            new_words.append(distinct)
            for start in range(0, len(distinct), WORDS_PER_CALL):
                new_ids.append(
                    encode(list(np.asarray(distinct[start : start + WORDS_PER_CALL])))
                )
        self._words = pa.concat_arrays([self._words, *new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        indices = pc.index_in(words, pa.concat_arrays([cached_words, *new_words]))
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)

    def _together(self, words: list[bytes]) -> pa.Array:
        """Encode the words as one text and split at end-of-word tokens, if each has exactly one."""
        (ids,) = self._encode_whole([b"".join(words)])
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        if len(ends) != len(words):
            return self._singly(words)
        buffers = [
            None,
            pa.py_buffer(np.append(0, ends * ID_TYPE.itemsize)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _singly(self, words: list[bytes]) -> pa.Array:
        return _to_binary_array(self._encode_whole(words))


def _to_binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def _separate_punctuation(text: bytes) -> bytes:
    text = text.decode(errors="replace").encode()
    byte_classes = np.frombuffer(text.translate(BYTE_CLASSES), np.uint8)
    split_offsets = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    return b" ".join(
        [text[a:b] for a, b in pairwise([0, *split_offsets.tolist(), len(text)])]
    )
