"""Pack tokenized documents into training sequences with balanced compute cost.

Attention is masked between the pieces of a sequence, so a piece of ``n`` tokens costs ``n`` for the linear layers
plus a multiple of ``n * n``. Full sequences can therefore still differ in cost, and the most expensive one
determines the duration of a training step.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)

from airledger.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from airledger.llm.shards import select_id_and_text
from airledger.llm.tokenizing import TEXT_BYTES_PER_BATCH, TokenizerFile, encode_batches

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Packer:
    """Assign document pieces to fixed-capacity sequences, balancing their estimated cost.

    ``attention_weight`` is the attention cost of a token pair relative to the linear-layer cost of one token,
    roughly ``1 / (6 * hidden_size)``.
    """

    capacity: int = 1024
    attention_weight: float = 1 / (6 * 768)

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError("a sequence must hold at least one token")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the cost of a piece, in units of one token's linear-layer cost."""
        return length + self.attention_weight * length * length

    def plan(self, lengths: np.ndarray) -> np.ndarray:
        """Return (document, start, length, sequence, offset) rows in document order, using the fewest sequences.

        Long documents are first split into full sequences. The remainders of all documents are then balanced by cost.
        """
        num_full, remainders = np.divmod(lengths, self.capacity)
        full = np.zeros((num_full.sum(), 5), np.int64)
        full[:, 0], full[:, 1] = (
            np.repeat(np.arange(len(lengths)), num_full),
            concat_ranges(0, num_full) * self.capacity,
        )
        full[:, 2], full[:, 3] = self.capacity, np.arange(len(full))
        balanced = np.array(
            list(self._balance(remainders, lengths - remainders, len(full))), np.int64
        ).reshape(-1, 5)
        pieces = np.concatenate([full, balanced])
        return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]

    def _balance(
        self, lengths: np.ndarray, starts: np.ndarray, first_sequence_id: int
    ) -> Iterator[tuple[int, ...]]:
        """Greedily assign the longest pending piece to the lowest-cost sequence that can fit it.

        If none can, the piece is split to fill the emptiest sequence and the remainder is requeued. Pieces are
        processed longest first, so a sequence without enough space stays in ``deferred`` until they fit.
        """
        pending = [
            piece
            for piece in zip((-lengths).tolist(), range(len(lengths)), starts.tolist())
            if piece[0]
        ]
        heapify(pending)
        num_sequences = -(-int(lengths.sum()) // self.capacity)
        deferred = [(0, 0.0, first_sequence_id + i) for i in range(num_sequences)]
        available = []
        while pending:
            neg_length, doc_index, start = heappop(pending)
            length = -neg_length
            while deferred and deferred[0][0] + length <= self.capacity:
                used, cost, sequence_id = heappop(deferred)
                heappush(available, (cost, used, sequence_id))
            if available:
                cost, used, sequence_id = heappop(available)
            else:
                used, cost, sequence_id = heappop(deferred)
                length = self.capacity - used
                heappush(pending, (neg_length + length, doc_index, start + length))
            yield doc_index, start, length, sequence_id, used
            heappush(deferred, (used + length, cost + self.cost(length), sequence_id))


def pack(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    separator_id: int,
    packer: Packer = Packer(),
    pool_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split the ids into pieces assigned to sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (in the sequence, contiguous from 0), ``cost`` and ``ids``
    (little-endian unsigned 32-bit integers).

    Each task packs its own documents in pools of ``pool_bytes`` of text, so no tokens are shuffled, and the total
    padding per pool is less than one sequence. Which documents share a sequence depends on the input
    partitioning. Null or empty text produces only the separator. Every row is packed, including rows with null or
    duplicate ids, and pieces of equal length are assigned in id order.
    """
    definition = tokenizer.definition

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        for pool, tokens in encode_batches(batches, definition, pool_bytes):
            doc_tokens = tokens.lengths() + 1
            pieces = packer.plan(doc_tokens)
            for rows in bounded_slices(doc_tokens, _TOKENS_PER_BATCH):
                token_ids = np.insert(
                    tokens.ids(rows), np.cumsum(doc_tokens[rows] - 1), separator_id
                )
                begin, end = np.searchsorted(pieces[:, 0], [rows.start, rows.stop])
                doc_index, start, length, sequence_index, offset = pieces[begin:end].T
                yield pa.record_batch(
                    {
                        "doc_id": pool["doc_id"].take(doc_index).combine_chunks(),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_index],
                        "sequence_id": first_sequence_id + sequence_index,
                        "offset": offset,
                        "cost": packer.cost(length.astype(float)),
                        "ids": to_binary(
                            token_ids.astype("<u4", copy=False),
                            lengths_to_offsets(length),
                        ),
                    }
                )
            first_sequence_id += pieces[:, 3].max() + 1

    # Sort so that a retried task produces the same sequences, even if its input comes from a shuffle.
    texts = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``piece_lengths`` (for the attention mask), ``cost`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length")))
        .getField("length")
        .alias("piece_lengths"),
        F.sum("cost").alias("cost"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad("ids", 4 * capacity, lit(padding_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count(F.length("ids")) == 1, col("ids")).otherwise(padded)
    )
