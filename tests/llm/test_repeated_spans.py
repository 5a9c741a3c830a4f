"""Tests for suffix sorting and span removal against brute force. All texts are synthetic."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spatewatch.llm import repeated_spans
from spatewatch.llm.difference_cover import suffix_array
from spatewatch.llm.repeated_spans import RepeatSettings, remove_repeated_spans
from spatewatch.storage import scratch
from tests.llm import brute_force
from tests.llm.corpora import make_documents, collect_sorted, generate_text


def run_span_removal(spark, texts, config=RepeatSettings()):
    return collect_sorted(remove_repeated_spans(make_documents(spark, texts), config))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 9))
def test_suffix_array_matches_naive_sort(pattern, n_repeats):
    symbols = pattern * n_repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize("bucket_bytes", [40, 1 << 20])
def test_spans_match_brute_force_regardless_of_bucket_size(spark, bucket_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab\0é", k=rng.randrange(200))) for _ in range(80)]
    texts += [
        f"{generate_text(n, 2)} a common line {generate_text(-n, 2)}" for n in range(60)
    ]
    texts += [texts[0], "xy" * 30, "z" * 13, "w" * 12, None, ""]
    result = run_span_removal(spark, texts, RepeatSettings(12, bucket_bytes))
    assert [
        (row.spans, row.kept_bytes) for row in result
    ] == brute_force.repeated_spans(texts, 12)


@pytest.mark.parametrize("bucket_bytes", [1, 150, 1 << 20])
def test_passages_match_brute_force_without_affecting_spans(spark, bucket_bytes):
    rng = random.Random(2)
    words = [
        word + sep
        for word in ["a", "A", "ab", "é\0"]
        for sep in [" ", " ", "\n", " \t"]
    ]
    texts = ["".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    texts += [
        f"{generate_text(n, 4)} a b c d e f {generate_text(-n, 4)}" for n in range(60)
    ]
    texts += [
        texts[0],
        "x y " * 30,
        "z " * 7,
        "w " * 6,
        "v " * (16_384 + 6),
        " \n",
        None,
        "",
    ]
    texts += ["1 2 3", "4 5 6", " 1 2 3 4 5 6 ", "g h i j k lm", "g h i j k lmn"]
    result = run_span_removal(
        spark, texts, RepeatSettings(12, bucket_bytes, passage_words=6)
    )
    assert [row.passages for row in result] == brute_force.repeated_word_spans(texts, 6)
    assert [
        (row.spans, row.kept_bytes) for row in result
    ] == brute_force.repeated_spans(texts, 12)


def test_window_is_exact_and_respects_document_boundaries(spark):
    full_window, short, split, repeated = (
        generate_text(n, 200)[:400] for n in range(4)
    )
    long_text = generate_text("long", 9000)
    texts = [
        f"<{full_window}>",
        f"[{full_window}]",
        f"1{short[:399]}1",
        f"2{short[:399]}2",
        split[:200],
        split[200:],
        split,
        f"{repeated}+{repeated}",
        long_text,
        long_text[16_000:16_800],
    ]
    assert [row.text for row in run_span_removal(spark, texts)] == [
        "<>",
        "[]",
        *texts[2:7],
        "+",
        long_text[:16_000] + long_text[16_800:],
        "",
    ]


def test_removes_single_byte_runs_exceeding_sort_capacity(spark):
    runs = ["=" * length for length in range(400, 2501)]
    result = run_span_removal(spark, [f"<{'=' * 900}>", "=" * 399, "-" * 400, *runs])
    assert [row.text for row in result] == ["<>", "=" * 399, "-" * 400] + [""] * len(
        runs
    )


def test_single_byte_run_in_oversized_bucket_is_removed_only_if_window_repeats(spark):
    texts = [
        "a" * 12,
        "b" * 13,
        f"<{'c' * 12}>",
        f"[{'c' * 12}]",
        "d" * 11,
        "e" * (16_384 + 12),
    ]
    result = run_span_removal(spark, texts, RepeatSettings(12, bucket_bytes=1))
    assert [
        (row.spans, row.kept_bytes) for row in result
    ] == brute_force.repeated_spans(texts, 12)


def test_replaces_split_multibyte_characters_and_preserves_nulls(spark):
    result = run_span_removal(spark, ["abcdé", "abcdè", None], RepeatSettings(window=4))
    assert [(row.text, row.kept_bytes, row.n_bytes) for row in result] == [
        ("\ufffd", b"\xa9", 6),
        ("\ufffd", b"\xa8", 6),
        (None, b"", 0),
    ]


def test_removes_exact_duplicates_without_fetching_segments(spark, monkeypatch):
    original_fetch = repeated_spans._fetch_segments
    fetched = []

    def fetch_spy(*args):
        fetched.append(original_fetch(*args))
        return fetched[-1]

    monkeypatch.setattr(repeated_spans, "_fetch_segments", fetch_spy)
    duplicate = generate_text("copied", 400)
    unique = generate_text("single", 400)
    assert [
        row.text for row in run_span_removal(spark, [duplicate, unique, duplicate])
    ] == ["", unique, ""]
    assert [segments.count() for segments in fetched] == [0]


def test_frequent_passage_needs_one_extra_sort_and_few_scratch_tables(
    spark, monkeypatch
):
    fetch_spy = Mock(wraps=repeated_spans._fetch_segments)
    scratch_spy = Mock(wraps=scratch.scratch_folder)
    monkeypatch.setattr(repeated_spans, "_fetch_segments", fetch_spy)
    monkeypatch.setattr(scratch, "scratch_folder", scratch_spy)
    common = generate_text("common", 200)[:450]
    texts = [
        f"{generate_text(n, 12)}{n}{common}{n}{generate_text(-n, 12)}"
        for n in range(150)
    ]
    texts += texts[:3]
    result = run_span_removal(spark, texts, RepeatSettings(bucket_bytes=2000))
    assert [
        (row.spans, row.kept_bytes) for row in result
    ] == brute_force.repeated_spans(texts, 400)
    assert fetch_spy.call_count == 2 and scratch_spy.call_count <= 18
