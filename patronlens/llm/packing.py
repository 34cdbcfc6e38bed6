"""Pack documents into full training sequences with balanced compute cost."""

import heapq
from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from patronlens.llm.arrays import lengths_to_offsets, bytes_to_strings
from patronlens.llm.frames import doc_id, doc_text, estimate_num_partitions
from patronlens.llm.memory import release_freed_memory
from patronlens.llm.tokenizing import BYTE_BPE, TextEncoder

POOL_BYTES = 32 * 2**20
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, cost double, ids binary"""


@dataclass(frozen=True)
class SequenceShape:
    """Sequence settings for a model: ``capacity`` in tokens, the end-of-document token id and the model width."""

    capacity: int = 1024
    end_id: int = 0
    model_width: int = 768

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the compute cost of a piece that attends only to itself, in units of one token's dense-layer cost.

        For ``n`` tokens, a layer of width ``d`` takes ``24 d n^2`` dense FLOPs and ``4 d n^2`` attention FLOPs.
        """
        return length + length**2 / (6 * self.model_width)


def pack_documents(
    docs: DataFrame,
    tokenizer: str = BYTE_BPE,
    shape: SequenceShape = SequenceShape(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence. Return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It sits at ``offset``
    in ``sequence_id`` and adds ``cost`` to that sequence. ``ids`` holds its token ids as little-endian uint32.

    A single shuffle hash-partitions documents into pools of about ``pool_bytes``, which ``balance_pieces`` packs
    independently. As a result, sequences mix all sources, the output does not depend on the input layout, and
    each pool has less than one sequence of padding. Sequence ids are unique but not consecutive.

    A null or empty text yields a piece containing only the end id. Every row is a separate document, including
    duplicates and rows with a null id. Among pieces of equal cost, the lower ``doc_id`` is assigned first.
    """
    encoder = TextEncoder.from_file(tokenizer)
    n_pools = estimate_num_partitions(docs, pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = range(key[0].as_py(), 2**63, n_pools)
        # Load the tokenizer in a copy of the encoder, so it is freed once the pool is packed.
        yield from _pack_parts(
            _buffer_batches(batches, 2 * pool_bytes),
            replace(encoder),
            shape,
            sequence_ids,
        )
        release_freed_memory()

    pooled = docs.select(doc_id(), doc_text()).withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, shape: SequenceShape = SequenceShape()
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded with the end id, ``cost``, and its pieces for the attention mask."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(shape.end_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(token_ids, shape.capacity * ID_TYPE.itemsize, padding).alias("ids"),
            aggregate(
                "pieces.length", lit(0.0), lambda acc, length: acc + shape.cost(length)
            ).alias("cost"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def balance_pieces(doc_lengths: np.ndarray, shape: SequenceShape) -> np.ndarray:
    """Bin-pack documents into the fewest sequences. Return rows of (document, start, length, sequence, offset).

    Documents are split at the capacity. In descending cost order, each piece goes to the lowest-cost sequence it
    fits in. If it fits in none, it fills the sequence with the most free space and the remainder is requeued.
    """
    capacity = shape.capacity
    pending = [
        (-min(capacity, doc_length - start), doc_index, start)
        for doc_index, doc_length in enumerate(doc_lengths.tolist())
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits one piece stays available until it is assigned one.
    available = [
        (0.0, sequence, 0) for sequence in range(-(-int(doc_lengths.sum()) // capacity))
    ]
    too_full, assignments = [], []
    while pending:
        negative_length, doc_index, start = heapq.heappop(pending)
        piece_length = -negative_length
        while too_full and too_full[0][0] + piece_length <= capacity:
            used, cost, sequence = heapq.heappop(too_full)
            heapq.heappush(available, (cost, sequence, used))
        if available:
            cost, sequence, used = heapq.heappop(available)
        else:
            used, cost, sequence = heapq.heappop(too_full)
        length = min(piece_length, capacity - used)
        assignments.append((doc_index, start, length, sequence, used))
        heapq.heappush(too_full, (used + length, cost + shape.cost(length), sequence))
        if length < piece_length:
            heapq.heappush(pending, (length - piece_length, doc_index, start + length))
    return np.array(assignments, np.int64).reshape(-1, 5)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Buffer a pool's batches into one table, or several if duplicate rows push it past ``max_bytes``."""
    buffer = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _pack_parts(
    parts: Iterator[pa.Table],
    encoder: TextEncoder,
    shape: SequenceShape,
    sequence_ids: range,
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces for every part of a pool, continuing the sequence ids from one part to the next."""
    for part in parts:
        sequence_ids = yield from _pack_pool(part, encoder, shape, sequence_ids)


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, shape: SequenceShape, sequence_ids: range
) -> Generator[pa.RecordBatch, None, range]:
    """Yield a pool's pieces in chunks of documents. Assign ids from ``sequence_ids`` and return the unused ones."""
    encoded = encoder.encode(pool["text"].chunks)
    lengths_by_chunk = [chunk.lengths() + 1 for chunk in encoded]
    doc_lengths = np.concatenate(lengths_by_chunk)
    sort_order = pc.sort_indices(
        pool, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    pieces = balance_pieces(doc_lengths[sort_order], shape)
    pieces[:, 0] = sort_order[pieces[:, 0]]
    pieces = pieces[np.lexsort([pieces[:, 1], pieces[:, 0]])]

    chunk_ends = np.searchsorted(
        pieces[:, 0], np.cumsum(list(map(len, lengths_by_chunk)))
    )
    for chunk, chunk_pieces in zip(encoded, np.split(pieces, chunk_ends)):
        (doc_index, start, length, sequence, offset), token_ids = (
            chunk_pieces.T,
            chunk.ids(),
        )
        tokens = np.insert(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], shape.end_id
        ).astype(ID_TYPE)
        packed = bytes_to_strings(
            tokens, lengths_to_offsets(length) * ID_TYPE.itemsize
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(doc_index).combine_chunks(),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_index],
                "sequence_id": sequence_ids.start + sequence_ids.step * sequence,
                "offset": offset,
                "cost": shape.cost(length),
                "ids": packed,
            }
        )
    return sequence_ids[int(pieces[:, 3].max()) + 1 :]
