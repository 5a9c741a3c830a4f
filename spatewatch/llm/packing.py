"""Pack tokenized documents into fixed-capacity training sequences.

Documents are tokenized map-side and split into pieces if they exceed the sequence capacity. A
single shuffle hash-partitions the pieces, which mixes sources and spreads out duplicates. Each task
then packs its pieces in bounded pools using Karmarkar-Karp differencing. This leaves about 2%
padding, most of which is filled by splitting up the contents of the least-full sequences.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from spatewatch.limits import get_shuffle_partitions
from spatewatch.llm.batches import SLICE_BYTES, slice_by_size
from spatewatch.llm.columns import to_utf8_bytes
from spatewatch.llm.differencing import pack_windows, compact_windows
from spatewatch.llm.tokens import ID_TYPE, Encoder

PIECE_INT_FIELDS = dict.fromkeys(
    ["doc_id", "start", "length", "doc_tokens"], pa.int64()
)
SHUFFLED_PIECE_TYPE = pa.struct(
    {**PIECE_INT_FIELDS, "ids": pa.binary(), "ticket": pa.int64()}
)
PACKED_PIECE_TYPE = pa.struct(
    {
        **PIECE_INT_FIELDS,
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

# Each task's sequence IDs start at its partition ID shifted left by this many bits.
SEQUENCE_BITS = 32

# Limits task size when the session has too few shuffle partitions for the corpus.
MAX_POOLS_PER_TASK = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``end_id`` is the EOS token appended to each document. A sequence within ``slack`` tokens of
    capacity is considered full.

    Pools larger than about a thousand pieces take longer per piece without packing any tighter.
    If ``fill_gaps`` is disabled, documents that fit in a sequence are never split.
    """

    capacity: int = 2048
    end_id: int = 1
    slack: int = 24
    pool_pieces: int = 1024
    fill_gaps: bool = True


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    The columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` (unique but not consecutive)
    and ``offset`` (pieces are contiguous from 0). All other input columns are dropped.

    Every token belongs to exactly one piece. Null or empty text produces only the EOS token. Rows
    with a null or duplicate ID are packed normally. The layout depends on the rows and the number
    of shuffle partitions but not on row order, so task retries are deterministic.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    tokenize = partial(_tokenize_and_split, shared=shared, rules=settings)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    pieces = texts.mapInArrow(tokenize, from_arrow_type(SHUFFLED_PIECE_TYPE))
    n_pools = math.ceil(docs.count() / settings.pool_pieces)
    n_partitions = max(
        n_pools // MAX_POOLS_PER_TASK + 1,
        min(n_pools, get_shuffle_partitions(docs.sparkSession)),
    )
    shuffled = pieces.repartition(n_partitions, "ticket").sortWithinPartitions(
        "ticket", "doc_id", "start"
    )
    return shuffled.mapInArrow(
        partial(_pack_pools, rules=settings), from_arrow_type(PACKED_PIECE_TYPE)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.array_join(sorted_pieces["ids"].cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _get_cached_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value to reuse its cache across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, rules: PackingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield pieces with a pseudo-random shuffle key (``ticket``), distinct even for duplicate rows."""
    encoder = _get_cached_encoder(shared)
    token_bytes = ID_TYPE.itemsize
    eos = np.array(rules.end_id, ID_TYPE).tobytes()
    occurrence_counts: Counter[int] = Counter()
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_pylist(), 4 * SLICE_BYTES
        ):
            columns, pieces = batch[row_slice].to_pydict(), []
            for doc_id, ids in zip(columns["doc_id"], encoder.encode(columns["text"])):
                ids += eos
                n_tokens = len(ids) // token_bytes
                doc_hash = xxh3_64_intdigest(ids + str(doc_id).encode())
                occurrence_counts[doc_hash] += 1
                for start in range(0, n_tokens, rules.capacity):
                    piece = ids[
                        start * token_bytes : (start + rules.capacity) * token_bytes
                    ]
                    shuffle_key = (
                        xxh3_64_intdigest(
                            b"%d %d" % (occurrence_counts[doc_hash], start), doc_hash
                        )
                        >> 1
                    )
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece) // token_bytes,
                            n_tokens,
                            piece,
                            shuffle_key,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, SHUFFLED_PIECE_TYPE)
            )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], rules: PackingSettings
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
    token_bytes = ID_TYPE.itemsize
    for pool in _rebatch_into_pools(batches, rules.pool_pieces):
        doc_ids, starts, lengths, doc_tokens, ids, _ = pool.to_pydict().values()
        windows = [
            [(index, 0, lengths[index]) for index in sorted(piece_indices)]
            for piece_indices in pack_windows(lengths, rules.capacity, rules.slack)
        ]
        if rules.fill_gaps:
            windows = compact_windows(windows, rules.capacity, rules.slack)
        packed_rows = []
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for index, start, length in window:
                metadata = (
                    doc_ids[index],
                    starts[index] + start,
                    length,
                    doc_tokens[index],
                )
                token_ids = ids[index][
                    start * token_bytes : (start + length) * token_bytes
                ]
                packed_rows.append((*metadata, token_ids, sequence_id, offset))
                offset += length
        yield pa.RecordBatch.from_struct_array(pa.array(packed_rows, PACKED_PIECE_TYPE))


def _rebatch_into_pools(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``size`` rows; the last includes the remainder, as small pools pack poorly."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffer, batch])
        while len(rows) >= 2 * size:
            yield rows[:size]
            rows = rows[size:]
        buffer = [rows]
    yield from buffer
