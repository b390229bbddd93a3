import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries
from airledger.llm.packing import Packer, assemble_sequences, pack
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import get_physical_plan, get_sample_data_dir


def brute_force_plan(packer, lengths):
    """Compute a reference result for ``Packer.plan`` by scanning all sequences for every piece."""
    used = [0] * -(-sum(lengths) // packer.capacity)
    costs = [0.0] * len(used)
    pending = [(-n, doc_index, 0) for doc_index, n in enumerate(lengths)]
    pieces = []
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        candidates = [
            (costs[s], used[s], s)
            for s in range(len(used))
            if used[s] - neg_length <= packer.capacity
        ]
        sequence_id = min(candidates or zip(used, costs, range(len(used))))[2]
        length = min(-neg_length, packer.capacity - used[sequence_id])
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )
        pieces.append([doc_index, start, length, sequence_id, used[sequence_id]])
        used[sequence_id], costs[sequence_id] = used[sequence_id] + length, costs[
            sequence_id
        ] + packer.cost(length)
    return sorted(pieces)


def compute_sequence_lengths(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 63), min_size=1, max_size=60))
def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity(lengths):
    packer = Packer(64, 0.25)
    assert packer.plan(np.array(lengths)).tolist() == brute_force_plan(packer, lengths)


def test_quadratic_cost_separates_short_piece_from_long_piece():
    assign_sequences = (
        lambda weight: Packer(100, weight)
        .plan(np.array([60, 35, 35, 20]))[:, 3]
        .tolist()
    )
    assert assign_sequences(0) == [0, 1, 1, 0] and assign_sequences(1) == [0, 1, 1, 1]


@pytest.mark.parametrize("capacity, pool_bytes", [(1024, 2**25), (100, 3000)])
def test_packs_every_token_exactly_once(
    spark, tokenizer, token_ids, capacity, pool_bytes
):
    rows = read_sample_rows("documents", "doc_id", "text")[:40] + EDGE_CASE_ROWS
    pieces = pack(
        make_documents_df(spark, rows), tokenizer, 7, Packer(capacity), pool_bytes
    ).collect()
    compute_sequence_lengths(pieces, capacity)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4", piece.length).tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, [*token_ids(text), 7]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    "texts, expected",
    [(["a b", "c"], [64, 275, 0, 66, 0] + [9] * 11), (["a b", ""], [64, 275, 0, 0])],
)
def test_pads_sequences_unless_length_is_power_of_two(
    spark, tokenizer, texts, expected
):
    (sequence,) = assemble_sequences(
        pack(make_documents_df(spark, enumerate(texts), 1), tokenizer, 0, Packer(16)),
        9,
        16,
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == expected
        and sequence.piece_lengths[0] == 3
    )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    rows = [(doc_id, "word " * (doc_id % 5)) for doc_id in range(40)]
    forward_df, reversed_df = (
        pack(make_documents_df(spark, ordered_rows, 1), tokenizer, 0, Packer(8))
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input(spark, tokenizer):
    assert (
        assemble_sequences(pack(make_documents_df(spark, []), tokenizer, 0), 0).count()
        == 0
    )


def test_packs_sample_tightly_without_shuffle(spark, token_ids):
    packed_df = queries.packed_pieces(spark, get_sample_data_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(packed_df)
    pieces = packed_df.collect()
    packed_lengths = defaultdict(int)
    rows = read_sample_rows("documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*token_ids(text), 0], "<u4") for doc_id, text in rows
    }
    for piece in sorted(pieces):
        assert piece.start == packed_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        sum(1024 - length for length in compute_sequence_lengths(pieces, 1024).values())
        < 1024
    )
