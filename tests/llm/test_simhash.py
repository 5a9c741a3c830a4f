"""Tests for SimHash deduplication against brute force. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatewatch.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    blocking_byte_positions,
)
from tests.llm import brute_force
from tests.llm.corpora import make_documents, generate_text, with_extra_columns
from tests.support import find_connected_components, make_df, collect_sorted_tuples


def test_fingerprints_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÄB  c",
        "a b\u00a0c D",
        "a a a a a b",
        generate_text(1, 3000),
    ]
    result = (
        make_documents(spark, texts).coalesce(1).select(fingerprint("text")).collect()
    )
    assert [row[0] % 2**64 for row in result] == [
        brute_force.simhash(text) for text in texts
    ]


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_blocking_key_excludes_all_changed_bytes(distance):
    for changed in combinations(range(8), distance):
        assert any(
            set(changed).isdisjoint(positions)
            for positions in blocking_byte_positions(distance)
        )


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 512), (3, 8), (5, 32)])
def test_connected_components_match_brute_force(spark, distance, tile_size):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 7)))
        for centre in centres + centres[:1] * 5
        for _ in range(40)
    }
    signed = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    settings = SimHashSettings(max_distance=distance, tile_size=tile_size)
    neighbours = {node: set() for node in unsigned}
    for src, dst in find_near_duplicate_edges(
        make_df(spark, zip(signed), "node bigint"), settings
    ).collect():
        neighbours[src % 2**64].add(dst % 2**64)
        neighbours[dst % 2**64].add(src % 2**64)
    expected = brute_force.near_duplicate_clusters(unsigned, distance)
    assert 10 < len(expected) < len(unsigned) - 100
    actual = find_connected_components(unsigned, neighbours.get)
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, tight_limits):
    long_text = generate_text(1, 2000)
    other = generate_text(2, 50)
    third = generate_text(3, 50)
    rows = [
        (5, long_text),
        (None, long_text),
        (3, f"{long_text} more"),
        (8, None),
        (7, ""),
    ]
    rows += [(3, other)] * 30 + [(None, third)] * 2
    docs = with_extra_columns(make_df(spark, rows, "doc_id bigint, text string"))
    docs = docs.withColumn("fingerprint", F.lit("mine"))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert set(collect_sorted_tuples(deduped, "doc_id", "text")) == {
        (None, third),
        (3, other),
        rows[2],
        (7, ""),
    }
    assert (
        collect_sorted_tuples(deduped, "fingerprint", "row") == [("mine", "mine")] * 4
    )
