"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each document, the cost of a piece of n tokens has a linear term for
the dense layers and a quadratic term for attention. Documents are assigned longest first, each to
the lowest-cost sequence with enough remaining capacity.
"""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shipgauge.llm.documents import wrap_rows
from shipgauge.llm.tasks import split_into_blocks, broadcast_per_worker, batch_by_size
from shipgauge.llm.tokenizing import ID_BYTES, Encoder, TokenizerFile

POOL_TOKENS = 2**21
# A layer of width d takes 24 d^2 operations per token and 4 d per token pair; d = 1024.
ATTENTION_WEIGHT = 1 / 6144

_SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, cost double, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class Piece(NamedTuple):
    """A contiguous span of tokens from the document at index ``document``."""

    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``cost``, ``token_ids`` and ``pieces`` per sequence.

    Every row of ``docs``, including duplicates, is tokenized and terminated with ``eos_id``; a null
    or empty text yields only that token. Each token belongs to exactly one piece. ``token_ids`` are
    little-endian 32-bit integers, padded to ``capacity`` unless their count is a power of two.

    Each task packs its documents in pools of about ``pool_tokens``, so no tokens are shuffled. Each
    pool wastes less than one sequence of capacity. Sequence ids are unique but not consecutive, and
    which documents share a sequence depends on how the input is partitioned.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    Encoder(*tokenizer_file).verify()
    get_encoder = broadcast_per_worker(docs.sparkSession, Encoder, *tokenizer_file)
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    row_type = to_arrow_type(schema)

    def build_row(
        sequence_id: int, pieces: list[Piece], pool: list[_Document]
    ) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        token_ids = np.full(
            n_tokens if n_tokens.bit_count() == 1 else capacity, pad_id, "<u4"
        )
        piece_metadata = []
        for (doc_idx, start, length), offset in zip(pieces, offsets):
            _, doc_id, ids = pool[doc_idx]
            token_ids[offset : offset + length] = ids[start : start + length]
            piece_metadata.append((doc_id, start, length, len(ids), offset))
        cost = sum(piece_cost(piece.length, attention_weight) for piece in pieces)
        return sequence_id, n_tokens, cost, token_ids.tobytes(), piece_metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        documents = _encode_documents(batches, get_encoder(), eos_id)
        for pool in batch_by_size(
            documents, lambda document: len(document.ids), pool_tokens
        ):
            plan = pack_balanced(
                [len(document.ids) for document in pool], capacity, attention_weight
            )
            sequences = enumerate(plan, (pool[0].partition << 32) + n_sequences)
            rows = [
                build_row(sequence_id, pieces, pool)
                for sequence_id, pieces in sequences
            ]
            n_sequences += len(rows)
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    texts = wrap_rows(docs).selectExpr(
        "spark_partition_id() AS partition",
        "bigint(row.doc_id) AS doc_id",
        "binary(text) AS text",
    )
    return texts.mapInArrow(pack_partition, schema)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its own ``token_ids``."""
    piece_token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", piece_token_ids)


def piece_cost(length: int, attention_weight: float) -> float:
    """Return a piece's compute cost, in units of one token's pass through the dense layers."""
    return length + attention_weight * length * length


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[list[Piece]]:
    """Pack documents into the minimum number of sequences, balancing their cost.

    A document that fits in no sequence is split: it fills the sequence with the most remaining
    capacity, and the remainder is requeued.
    """
    n_sequences = -(-sum(lengths) // capacity)
    plan: list[list[Piece]] = [[] for _ in range(n_sequences)]
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    queue = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapify(queue)
    # Lengths never increase, so keep sequences that are too full in a max-heap by free space
    # until a shorter document fits.
    cost_heap = [(0.0, seq_idx) for seq_idx in range(n_sequences)]
    space_heap = []
    while queue:
        neg_length, doc_idx, start = heappop(queue)
        length = -neg_length
        while space_heap and free_space[space_heap[0][1]] >= length:
            _, seq_idx = heappop(space_heap)
            heappush(cost_heap, (costs[seq_idx], seq_idx))
        while cost_heap and free_space[cost_heap[0][1]] < length:
            _, seq_idx = heappop(cost_heap)
            heappush(space_heap, (-free_space[seq_idx], seq_idx))
        _, seq_idx = heappop(cost_heap or space_heap)
        piece_length = min(length, free_space[seq_idx])
        plan[seq_idx].append(Piece(doc_idx, start, piece_length))
        free_space[seq_idx] -= piece_length
        costs[seq_idx] += piece_cost(piece_length, attention_weight)
        if free_space[seq_idx]:
            heappush(cost_heap, (costs[seq_idx], seq_idx))
        if piece_length < length:
            heappush(queue, (piece_length - length, doc_idx, start + piece_length))
    return plan


class _Document(NamedTuple):
    partition: int
    doc_id: int | None
    ids: np.ndarray


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            partitions, doc_ids, texts = (
                column[block].to_pylist() for column in batch.columns
            )
            ids, counts = encoder.encode(texts)
            ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
            yield from map(
                _Document,
                partitions,
                doc_ids,
                np.split(ids_with_eos, np.cumsum(counts + 1)),
            )
