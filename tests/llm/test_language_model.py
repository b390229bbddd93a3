import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import queries
from airledger.llm.arrays import lengths_to_offsets
from airledger.llm.hmm import HiddenMarkov
from airledger.llm.language_model import score_documents, train_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    list(map(len, SEQUENCES))
)
MODEL = HiddenMarkov.from_counts(100 * np.random.default_rng(0).random((3, 1 + 3 + 4)))


def enumerate_state_paths(sequence):
    """Yield every hidden state path and its joint probability with ``sequence``."""
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transitions[transition] for transition in pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emissions[
            path, sequence
        ].prod()


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def compute_unigram_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = np.zeros((3, 8))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            transitions = ((a, 1 + b) for a, b in pairwise(path))
            emissions = ((a, 4 + b) for a, b in zip(path, sequence))
            events = [(path[0], 0), *transitions, *emissions]
            for event in events:
                expected[event] += prob / likelihood
    assert MODEL.expected_counts(*FLAT_SEQUENCES) == pytest.approx(expected)


@pytest.mark.parametrize("training_rows", [[], EDGE_CASE_ROWS[:9]])
def test_scores_edge_case_rows(spark, training_rows, nothing_is_small):
    model = train_language_model(
        make_documents_df(spark, training_rows), rounds=1, frequent_tokens=5
    )
    scored_rows = collect_sorted_rows(
        score_documents(
            make_documents_df(spark, EDGE_CASE_ROWS), model, shard_bytes=100_000
        )
    )
    assert_same_rows(
        [row[:4] for row in scored_rows],
        compute_unigram_scores(EDGE_CASE_ROWS, training_rows),
    )
    assert all(-math.inf < row[4] < 0 for row in scored_rows)
    assert score_documents(make_documents_df(spark, []), model).count() == 0


def test_model_is_partition_invariant_normalized_and_learns_topics(spark):
    topics = [words(seed, 30).split() for seed in range(2)]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 2], k=60))) for n in range(80)
    ]
    options = {
        "states": 4,
        "rounds": 3,
        "frequent_tokens": 40,
        "spelling_classes": 64,
        "segment_tokens": 25,
    }
    model, repartitioned_model = (
        train_language_model(make_documents_df(spark, rows, num_partitions), **options)
        for num_partitions in (1, 5)
    )
    assert model.scorer.states.emissions == pytest.approx(
        repartitioned_model.scorer.states.emissions
    )

    scorer, (vocab_tokens, counts) = model.scorer, zip(*model.vocabulary.collect())
    symbols = scorer.alphabet.symbols(pa.array(vocab_tokens))
    prob_per_count = scorer.states.emissions / scorer.masses
    assert prob_per_count[:, symbols] @ (np.array(counts) + 1) + prob_per_count[
        :, 40:
    ].sum(axis=1) == pytest.approx(np.ones(4))

    grouped = topics[0] + topics[1]
    interleaved = [word for pair in zip(*topics) for word in pair]
    grouped_row, interleaved_row = sorted(
        score_documents(
            make_documents_df(spark, enumerate(map(" ".join, (grouped, interleaved)))),
            model,
        ).collect()
    )
    assert (
        grouped_row.base_score == pytest.approx(interleaved_row.base_score)
        and grouped_row.score > grouped_row.base_score > interleaved_row.score
    )


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = queries.language_model_scores(
        spark, get_sample_data_dir("sf0.01")
    ).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(unigram_scores, compute_unigram_scores(rows, training_rows))
    assert {row.doc_id for row in scored_rows if not row.held_out} == dict(
        training_rows
    ).keys()
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for _, text in training_rows)
    }
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.85
    )
