"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. Candidate
pairs that share a posting list are filtered by this minimum, verified by exact Hamming distance,
and grouped into connected components.

A posting list for a single byte would hold 1/256 of the corpus. The index therefore uses blocking
keys that combine several byte positions, chosen so that every pair meeting the minimum shares at
least one key. Identical fingerprints are indexed once, lists that are still too long are compared
tile by tile, and tasks emit spanning trees instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spatewatch.llm.batches import (
    WHITE_SPACE,
    Words,
    make_normalization_table,
    make_text_udf,
    rebatch_by_key,
)
from spatewatch.llm.columns import (
    temp_column_name,
    prepare_hash_join_side,
    text_key,
    to_utf8_bytes,
    with_lookup,
)
from spatewatch.operators.components import (
    find_component_roots,
    with_connected_components,
)
from spatewatch.storage.scratch import prepare_lookup_table, materialize

NORMALIZATION_TABLE = make_normalization_table(WHITE_SPACE, lower_case=True)
HASH_SEED = 42
N_BYTES = 8


@dataclass(frozen=True)
class SimHashSettings:
    """``max_distance`` must be 0 to 7 bits. ``tile_size`` affects performance only."""

    shingle_words: int = 3
    max_distance: int = 3
    tile_size: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < N_BYTES:
            raise ValueError(
                "Beyond 7 differing bits, fingerprints need not share any byte"
            )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle, and a text with no words gives zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, size=shingle_words), "bigint", 256
    )(text)


def with_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    keep_text: bool = True,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``is_representative``.

    A group is a connected component of near-duplicate fingerprints. Its id is its smallest
    ``doc_id``, or null if no member has one. Exactly one row with that id is the representative,
    even with duplicate rows or ids. Texts with no words, including null, share fingerprint zero.
    Rows are materialized once; ``keep_text=False`` drops the text from that copy and the result.
    """
    row_id_col = temp_column_name()
    docs = docs.withColumn("fingerprint", fingerprint("text", settings.shingle_words))
    docs = docs.withColumn(row_id_col, F.monotonically_increasing_id())
    docs = materialize(docs if keep_text else docs.drop("text"), "fingerprints")

    has_null_id = F.col("doc_id").isNull().alias("unnamed")
    nodes = docs.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(F.struct(has_null_id, "doc_id", F.col(row_id_col).alias("row_id"))).alias(
            "first"
        ),
        F.count("*").alias("n_rows"),
    )
    nodes = materialize(nodes, "nodes")
    members = materialize(
        with_connected_components(nodes, find_near_duplicate_edges(nodes, settings)),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    representatives = (
        members.select(F.col("node").alias("key"), "component")
        .join(
            prepare_hash_join_side(groups.filter(F.col("n_rows") > 1), "groups"),
            "component",
        )
        .select("key", "first.doc_id", "first.row_id")
    )

    def derive_columns(representative: Column) -> dict[str, Column]:
        return {
            "component_id": F.coalesce(representative["doc_id"], "doc_id"),
            "is_representative": F.coalesce(representative["row_id"], row_id_col)
            == F.col(row_id_col),
        }

    representatives = prepare_lookup_table(representatives, "leaders")
    return with_lookup(
        docs, F.col("fingerprint"), representatives, derive_columns
    ).drop(row_id_col)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the representative of each group, preserving the input schema.

    Only ids and digests are materialized. Among rows with the same id and text, an arbitrary one
    is kept.
    """
    key_col = temp_column_name()
    keyed = docs.withColumn(
        key_col, F.concat(text_key(), to_utf8_bytes(F.col("doc_id").cast("string")))
    )
    texts = keyed.select("doc_id", "text", key_col)
    grouped = with_near_duplicate_groups(texts, settings, keep_text=False)
    keep_flags = grouped.groupBy(key_col).agg(
        F.bool_or("is_representative").alias("one_stays"),
        F.bool_and("is_representative").alias("all_stay"),
    )
    duplicate_keys = prepare_lookup_table(
        keep_flags.filter(~F.col("all_stay")), "surplus"
    )
    deduped = keyed.join(duplicate_keys, key_col, "left_anti")
    keep_one_keys = duplicate_keys.filter("one_stays")
    if not keep_one_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(keep_one_keys, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def find_near_duplicate_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct fingerprints (``node``).

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    masks = [
        F.lit(_byte_mask(positions))
        for positions in blocking_byte_positions(settings.max_distance)
    ]
    terms = [F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in masks]
    postings = nodes.select("node", F.explode(F.array(*terms)).alias("term"))

    block_counts = postings.groupBy("term").agg(
        F.ceil(F.count("*") / settings.tile_size).cast("int").alias("n_blocks")
    )
    skewed_terms = prepare_lookup_table(
        block_counts.filter(F.col("n_blocks") > 1), "long-lists"
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    blocks = postings.join(skewed_terms, "term", "left").select(
        "node",
        "term",
        F.pmod(F.hash("node"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    tile_id = F.xxhash64("term", F.least("own", "other"), F.greatest("own", "other"))
    tiles = blocks.select(tile_id.alias("tile"), "node").repartition("tile")
    build_edges = partial(_build_tile_edges, max_distance=settings.max_distance)
    return tiles.sortWithinPartitions("tile").mapInArrow(
        build_edges, "src bigint, dst bigint"
    )


def blocking_byte_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return byte position sets such that any ``max_distance`` differing bytes leave one intact.

    For distances up to three, these are the 14 affine planes of the binary cube whose vertices are
    the positions: any three vertices lie in a plane, and the four outside it also form a plane.
    """
    positions = range(N_BYTES)
    if max_distance > 3:
        return list(combinations(positions, N_BYTES - max_distance))
    return [
        tuple(
            position
            for position in positions
            if (position & normal).bit_count() % 2 == parity
        )
        for normal in positions[1:]
        for parity in (0, 1)
    ]


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask = bytes(0xFF if position in positions else 0 for position in range(N_BYTES))
    return int.from_bytes(mask, "little", signed=True)


def _compute_fingerprints(texts: list[bytes], size: int) -> pa.Array:
    words = Words.of(texts, NORMALIZATION_TABLE)
    text_idx = words.owners()
    word_idx = np.arange(len(text_idx))
    text_end = words.bounds[text_idx + 1]
    is_shingle_start = (word_idx + size <= text_end) | (
        word_idx == words.bounds[text_idx]
    )
    starts = words.offsets[word_idx[is_shingle_start]].tolist()
    ends = (
        words.offsets[np.minimum(word_idx + size, text_end)[is_shingle_start]] - 1
    ).tolist()
    data = words.spaced
    hashes = [
        xxh64_intdigest(data[start:end], HASH_SEED) for start, end in zip(starts, ends)
    ]

    # Count eight bits at a time, using a per-text histogram of each hash byte.
    text_idx = text_idx[is_shingle_start]
    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + column, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ bit_table
        for column in np.array(hashes, "<u8").view(np.uint8).reshape(-1, N_BYTES).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"].to_numpy()
        roots = nodes[
            find_component_roots(
                len(nodes), _find_near_pairs(tiles, nodes, max_distance)
            )
        ]
        is_non_root = roots != nodes
        yield pa.record_batch({"src": roots[is_non_root], "dst": nodes[is_non_root]})


def _find_near_pairs(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return row indices of near-duplicate pairs in each tile; step k compares rows k apart."""
    bits = nodes.view(np.uint64)
    left = np.arange(len(nodes))
    pairs = []
    for step in count(1):
        left = left[left + step < len(nodes)]
        left = left[tiles[left + step] == tiles[left]]
        diff_bits = bits[left] ^ bits[left + step]
        n_shared_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_shared_bytes >= N_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append(np.stack([verified, verified + step]))
        if not len(left):
            return np.hstack(pairs)
