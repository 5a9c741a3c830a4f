"""Detect and remove benchmark contamination in a corpus.

Benchmark items are indexed in a word-level generalised suffix automaton that is shipped to the
tasks, so documents are matched map-side. A benchmark too large for one automaton is split across
several, which are built in parallel and materialized. Each automaton takes one pass over the
corpus, and only the matches are written between passes. Splitting does not change the result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spatewatch.limits import broadcast_if_small
from spatewatch.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    make_normalization_table,
    make_text_udf,
    find_true_runs,
)
from spatewatch.llm.columns import (
    temp_column_name,
    text_key,
    to_utf8_bytes,
    with_lookup,
    remove_spans,
)
from spatewatch.llm.suffix_automaton import NONE, Automaton, AutomatonBuilder
from spatewatch.storage.scratch import materialize

NORMALIZATION_TABLE = make_normalization_table(ASCII_NON_ALPHANUMERIC, lower_case=True)

# Items are hashed into this many blocks to compute word offsets without a single-task global sort.
N_BLOCKS = 1024
# Serialized automata are stored in chunks of this size, one per row.
AUTOMATON_CHUNK_BYTES = 1 << 20

SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int32())
)
MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it reaches ``min_words`` words or covers ``min_item_share`` of an item.

    A document with more than ``max_hit_share`` of its words in qualifying matches is dropped.
    No more items are added to an automaton once it holds ``automaton_words`` words.
    """

    min_words: int = 10
    min_item_share: float = 1.0
    max_hit_share: float = 0.5
    automaton_words: int = 500_000

    def window_length(self, n_item_words: int) -> int:
        return max(
            1, min(self.min_words, math.ceil(self.min_item_share * n_item_words))
        )


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add each document's matches against a benchmark with ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit`` (words in qualifying matches), ``longest_match`` (length of the
    longest one in words), ``item_ids`` (distinct, sorted as strings) and ``spans`` (maximal runs
    of matched words, as end-exclusive word and UTF-8 byte offsets).

    Null or empty documents and items have zero words. An item with a null id still matches but is
    omitted from ``item_ids``. Duplicate documents are preserved.
    """
    matches_col = temp_column_name()
    docs_df = _scan(docs_df, matches_col, _build_automata(benchmark_df, limits))
    return docs_df.withColumns(
        {name: F.col(matches_col)[name] for name in MATCHES_TYPE.names}
    ).drop(matches_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Remove benchmark matches from ``text``, leaving all other columns unchanged.

    A document is dropped if it exceeds ``max_hit_share``, or if the words around a removed span
    form a new match. Documents without a match, including null and empty ones, are unchanged.
    """
    automata_df = _build_automata(benchmark_df, limits)
    matches_col = temp_column_name()
    rescan_col = temp_column_name()
    matches = F.col(matches_col)
    has_matches = matches["n_hit"] > 0
    cleaned_text = remove_spans(to_utf8_bytes("text"), matches["spans"]).cast("string")
    repaired_df = (
        _scan(docs_df, matches_col, automata_df)
        .where(matches["n_hit"] <= limits.max_hit_share * matches["n_words"])
        .withColumn("text", F.when(has_matches, cleaned_text).otherwise(F.col("text")))
    )
    repaired_df = materialize(repaired_df, "repaired")
    rescanned_df = _scan(repaired_df.where(has_matches), rescan_col, automata_df)
    clean_df = rescanned_df.where(F.col(rescan_col)["n_hit"] == 0).drop(rescan_col)
    return repaired_df.where(~has_matches).union(clean_df).drop(matches_col)


def _scan(docs_df: DataFrame, matches_col: str, automata_df: DataFrame) -> DataFrame:
    """Match the texts against each automaton in turn, accumulating results in ``matches_col``."""
    return_type = from_arrow_type(MATCHES_TYPE).simpleString()
    scanned_df = docs_df.withColumn(matches_col, F.lit(None).cast(return_type))
    for pass_idx, automaton in enumerate(_load_automata(automata_df)):
        if pass_idx:
            # Truncate the lineage, or one task would run every pass with all automata in memory.
            scanned_df = _materialize_and_join_matches(docs_df, matches_col, scanned_df)
        match_udf = make_text_udf(
            partial(_match_texts, automaton=automaton), return_type
        )
        scanned_df = scanned_df.withColumn(matches_col, match_udf("text", matches_col))
    return scanned_df


def _materialize_and_join_matches(
    docs_df: DataFrame, matches_col: str, scanned_df: DataFrame
) -> DataFrame:
    """Materialize the matches found so far and join them back to the documents."""
    matches = F.col(matches_col)
    matches_df = scanned_df.where(matches["n_hit"] > 0).select(
        text_key().alias("key"), matches_col
    )
    matches_df = materialize(matches_df.dropDuplicates(["key"]), "matches")
    n_values = (
        matches_df.agg(
            F.sum(F.size(matches["item_ids"]) + F.size(matches["spans"]))
        ).first()[0]
        or 0
    )
    matches_df = broadcast_if_small(matches_df, n_values)
    return with_lookup(
        docs_df,
        text_key(),
        matches_df,
        lambda lookup: {matches_col: lookup[matches_col]},
    )


def _build_automata(benchmark_df: DataFrame, limits: MatchThresholds) -> DataFrame:
    """Build one automaton per benchmark ``part`` and materialize them as serialized chunks."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        to_utf8_bytes("text").alias("text"),
        make_text_udf(_count_words, "bigint")("text").alias("n_words"),
    ).withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(N_BLOCKS)))
    items_df = materialize(items_df.where(F.col("n_words") > 0), "items")
    block_sizes = dict(items_df.groupBy("block").agg(F.sum("n_words")).collect())
    block_offsets = np.cumsum(
        [0, *(block_sizes.get(block, 0) for block in range(N_BLOCKS))]
    )

    block_window = Window.partitionBy("block").orderBy("item_id", "text")
    offset_in_block = F.sum("n_words").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_expr = F.from_json(
        F.lit(str(block_offsets.tolist())), "array<bigint>"
    )
    word_offset = block_offsets_expr[F.col("block").cast("int")] + F.coalesce(
        offset_in_block, F.lit(0)
    )
    partitioned_df = (
        items_df.withColumn(
            "part", F.floor(word_offset / limits.automaton_words).cast("int")
        )
        .repartitionById(int(block_offsets[-1]) // limits.automaton_words + 1, "part")
        .sortWithinPartitions("part")
    )
    build_chunks = partial(_build_automaton_chunks, limits=limits)
    return materialize(
        partitioned_df.mapInArrow(build_chunks, "part long, start long, piece binary"),
        "automata",
    )


def _count_words(texts: list[bytes]) -> pa.Array:
    return pa.array(Words.of(texts, NORMALIZATION_TABLE).counts(), pa.int64())


def _build_automaton_chunks(
    batches: Iterator[pa.RecordBatch], limits: MatchThresholds
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for part_id, items in groupby(rows, itemgetter("part")):
        builder = AutomatonBuilder()
        for item in items:
            words = [
                word + b" "
                for word in item["text"].translate(NORMALIZATION_TABLE).split()
            ]
            builder.add(item["item_id"], words, limits.window_length(len(words)))
        serialized = pickle.dumps(vars(builder.build()))
        for start in range(0, len(serialized), AUTOMATON_CHUNK_BYTES):
            chunk = serialized[start : start + AUTOMATON_CHUNK_BYTES]
            yield pa.record_batch(
                {"part": [part_id], "start": [start], "piece": [chunk]}
            )


def _load_automata(automata_df: DataFrame) -> Iterator[Automaton]:
    """Yield the stored automata one at a time, or an empty one if the benchmark has no words."""
    part_ids = sorted(
        row.part
        for row in automata_df.where(F.col("start") == 0).select("part").collect()
    )
    if not part_ids:
        yield AutomatonBuilder().build()
    for part_id in part_ids:
        chunks = sorted(automata_df.where(F.col("part") == part_id).collect())
        yield Automaton(**pickle.loads(b"".join(row.piece for row in chunks)))


def _match_texts(
    texts: list[bytes], earlier: pa.Array, automaton: Automaton
) -> pa.Array:
    words = Words.of(texts, NORMALIZATION_TABLE)
    results = [
        result
        or {
            "n_words": n_words,
            "n_hit": 0,
            "longest_match": 0,
            "item_ids": [],
            "spans": [],
        }
        for result, n_words in zip(earlier.to_pylist(), words.counts().tolist())
    ]
    for row_idx, matches in _find_matches(words, automaton).items():
        result = results[row_idx]
        ranges = _merge_ranges(
            [(span["first_word"], span["end_word"]) for span in result["spans"]]
            + [
                (end - automaton.window_length[window], end)
                for end, window, _ in matches
            ]
        )
        item_ids = automaton.items_of(window for _, window, _ in matches)
        result.update(
            n_hit=sum(end - start for start, end in ranges),
            longest_match=max(
                result["longest_match"], *(length for _, _, length in matches)
            ),
            item_ids=sorted(item_ids.union(result["item_ids"])),
            spans=[_make_span(words, row_idx, start, end) for start, end in ranges],
        )
    return pa.array(results, MATCHES_TYPE)


def _find_matches(
    words: Words, automaton: Automaton
) -> dict[int, list[tuple[int, int, int]]]:
    """Return the automaton's matches by row index, omitting texts without a match.

    An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary
    words at least as long as the shortest window need to be scanned.
    """
    word_ids, unique_words = words.numbered()
    vocab_codes = [
        automaton.vocabulary.get(word, NONE) for word in np.asarray(unique_words)
    ]
    # Insert an out-of-vocabulary sentinel after each text so matches cannot cross text boundaries.
    codes = np.insert(np.array(vocab_codes, np.int32)[word_ids], words.bounds[1:], NONE)
    text_starts = words.bounds + np.arange(len(words.bounds))
    starts, ends = find_true_runs(codes != NONE)
    min_length = np.frombuffer(automaton.window_length, np.intc).min(initial=len(codes))
    starts, ends = (
        starts[ends - starts >= min_length],
        ends[ends - starts >= min_length],
    )
    row_indices = np.searchsorted(text_starts, starts, side="right") - 1

    matches: dict[int, list[tuple[int, int, int]]] = {}
    runs = np.column_stack(
        [row_indices, starts, ends, starts - text_starts[row_indices]]
    )
    for row_idx, start, end, run_offset in runs.tolist():
        for match_end, window, length in automaton.matches(codes[start:end].tolist()):
            matches.setdefault(row_idx, []).append(
                (run_offset + match_end, window, length)
            )
    return matches


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _make_span(
    words: Words, row_idx: int, first_word: int, end_word: int
) -> dict[str, int]:
    first_idx = words.bounds[row_idx] + first_word
    last_idx = words.bounds[row_idx] + end_word - 1
    last_word_length = words.offsets[last_idx + 1] - words.offsets[last_idx] - 1
    return {
        "first_word": first_word,
        "end_word": end_word,
        "start": words.starts[first_idx],
        "end": words.starts[last_idx] + last_word_length,
    }
