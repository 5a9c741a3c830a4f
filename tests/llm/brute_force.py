"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
from collections import Counter, defaultdict

import xxhash

from tests.support import find_connected_components

ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def benchmark_matches(texts, items, size=10):
    """Return the word count, matched word count and sorted matching item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := ALPHANUMERIC_WORD.findall(ascii_lower(text)):
            for ngram in word_ngrams(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for text in texts:
        words = ALPHANUMERIC_WORD.findall(ascii_lower(text))
        matched_positions = set()
        ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, ids - {None})))
        )
    return results


def text_metrics(text):
    text = text or ""
    words = SPACED_WORD.findall(text)
    lines = [line for line in text.split("\n") if SPACED_WORD.search(line)]
    counts = Counter(word_ngrams(words, 8))
    starts = [
        start for start, ngram in enumerate(word_ngrams(words, 8)) if counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )


def remove_cross_site_lines(texts, sites, min_sites):
    sites_by_line = defaultdict(set)
    for text, site in zip(texts, sites):
        for line in (text or "").split("\n"):
            if line.encode().strip():
                sites_by_line[line.encode().strip()].add(site)

    def should_keep(line):
        return len(sites_by_line[line.encode().strip()]) < min_sites

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def simhash(text, size=3):
    words = SPACED_WORD.findall(ascii_lower(text))
    shingles = word_ngrams(words, min(size, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def near_duplicate_clusters(fingerprints, max_distance=3):
    """Group unsigned fingerprints into connected components by Hamming distance."""
    distinct = set(fingerprints)

    def find_neighbours(node):
        return [
            other for other in distinct if (node ^ other).bit_count() <= max_distance
        ]

    return find_connected_components(distinct, find_neighbours)


def repeated_spans(texts, window):
    """Return the maximal repeated byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + window])
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def repeated_word_spans(texts, n_words):
    """Return the maximal byte ranges covered by repeated word n-grams for each text."""
    encoded = [(text or "").encode() for text in texts]

    def iter_ngrams(data):
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for (start, _), (_, end) in zip(word_spans, word_spans[n_words - 1 :]):
            yield b" ".join(data[start:end].split()), start, end

    counts = Counter(ngram for data in encoded for ngram, _, _ in iter_ngrams(data))
    results = []
    for data in encoded:
        covered = bytearray(len(data))
        for ngram, start, end in iter_ngrams(data):
            if counts[ngram] > 1:
                covered[start:end] = b"\1" * (end - start)
        results.append([run.span() for run in re.finditer(b"\1+", covered)])
    return results


def strict_pii_spans(text):
    """Return (kind, start, end) for each PII match that passes validation, sorted by start."""
    spans = [
        (kind, *match.span())
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid_match(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        total = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
