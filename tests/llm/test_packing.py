"""Exact round-trip tests for tokenisation and sequence packing. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spatewatch.llm.differencing import partition_by_differencing, pack_windows
from spatewatch.llm.packing import PackingSettings, assemble_sequences, pack_documents
from spatewatch.llm.tables import read_table
from spatewatch.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import make_documents, generate_text, read_table_rows
from tests.support import collect_sorted_tuples


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_differencing_matches_known_partitions():
    sizes = dict(enumerate([8, 7, 6, 5, 4]))
    assert sorted(load for load, _ in partition_by_differencing(sizes, 2)) == [14, 16]
    assert sorted(load for load, _ in partition_by_differencing(sizes, 3)) == [
        8,
        11,
        11,
    ]


def test_adds_windows_until_all_items_fit():
    assert len(pack_windows([6] * 10, capacity=10, slack=0)) == 10


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=80), st.integers(0, 5))
def test_packs_each_item_once_within_capacity(sizes, slack):
    windows = pack_windows(sizes, 50, slack)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    rng = random.Random(1)
    parts = [
        *" \n\t\x0b\x1c\x85\u00a0\u0301\x00",
        *"aEJİΣ7.!'😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)]
    path = resolve_tokenizer_path(vocabulary)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text("utf-8"))
    for batch in (texts, [""], ["\u00a0"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert (
            list(map(ids_of, encoder.encode([text.encode() for text in batch])))
            == expected
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
def test_documents_round_trip_through_packed_sequences(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    expected = Counter()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))

    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    sequences = {
        row.sequence_id: ids_of(row.ids) for row in assemble_sequences(pieces).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in pieces.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_short_documents_are_not_split_when_fill_gaps_is_disabled(spark):
    docs = make_documents(spark, [generate_text(n, 4 + n % 5) for n in range(200)])
    pieces = pack_documents(
        docs, resolve_tokenizer_path(), PackingSettings(50, slack=0, fill_gaps=False)
    )
    assert collect_sorted_tuples(pieces.filter("length = doc_tokens"), "doc_id") == [
        (n,) for n in range(200)
    ]


def test_packing_is_independent_of_row_order(spark):
    docs = make_documents(spark, [generate_text(n, n % 40) for n in range(300)])
    config = PackingSettings(capacity=64, slack=1, pool_pieces=20)
    baseline = collect_sorted_tuples(
        pack_documents(docs, resolve_tokenizer_path(), config)
    )
    shuffled = docs.orderBy(F.hash("text")).repartition(3)
    assert (
        collect_sorted_tuples(
            pack_documents(shuffled, resolve_tokenizer_path(), config)
        )
        == baseline
    )
    assert len({(piece[-2], piece[-1]) for piece in baseline}) == len(baseline)


def test_duplicate_rows_do_not_skew_partitions(spark):
    docs = spark.range(2000).selectExpr("1L AS doc_id", "'the same text' AS text")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(), PackingSettings(pool_pieces=100)
    )
    partition_sizes = collect_sorted_tuples(
        pieces.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) >= 8 and max(partition_sizes) < (500,)
