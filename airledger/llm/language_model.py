"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each state emits a *symbol*,
and each symbol emits a token. Frequent tokens have their own symbols; rare tokens are hashed into shared symbols
by spelling and split each symbol's probability by count. This keeps the HMM parameters at a fixed size so they
can be serialized with each task, while the full token counts stay in a Spark table that grows with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, desc, xxhash64
from pyspark.sql.types import StructType

from airledger.llm.arrays import (
    bounded_slices,
    from_texts,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    combine_chunks,
)
from airledger.llm.hmm import HiddenMarkov
from airledger.llm.shards import (
    apply_by_shard,
    repartition_evenly,
    select_id_and_text,
    sort_by_id,
    rebatch_by_bytes,
)
from airledger.runtime import materialize_to_parquet

_BYTES_PER_BATCH = 2**23
_TOKENS_PER_BATCH = 2**19
_SELF_TRANSITION_PROB = 0.9
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, the token ids and the per-text offsets. The end token is the empty string."""
    trimmed = pc.ascii_lower(
        pc.ascii_rtrim_whitespace(combine_chunks(texts).cast(pa.string()))
    )
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, " ", ""))
    )
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.offsets.to_numpy().astype(np.int64),
    )


@dataclass(frozen=True)
class Alphabet:
    """HMM symbol set: the ``frequent`` tokens, with their ``counts``, followed by the spelling classes."""

    frequent: pa.Array
    counts: np.ndarray
    classes: int

    @property
    def size(self) -> int:
        return len(self.frequent) + self.classes

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its symbol id.

        Spelling classes hash the first byte and the last two bytes, which hint at language and part of speech.
        """
        data, offsets = from_texts(tokens)
        data = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        ends = offsets[1:]
        spelling_keys = np.zeros(len(tokens), np.uint64)
        for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
            spelling_keys = spelling_keys << 8 | data[positions] * (ends > starts)
        class_symbols = len(self.frequent) + (
            mix_hashes(spelling_keys) % self.classes
        ).astype(np.int32)
        return pc.coalesce(pc.index_in(tokens, self.frequent), class_symbols).to_numpy()


@dataclass(frozen=True)
class Scorer:
    """Fixed-size part of the model. ``masses`` holds the sum of count + 1 over each symbol's tokens."""

    alphabet: Alphabet
    masses: np.ndarray
    states: HiddenMarkov
    train_tokens: int
    distinct_tokens: int

    def rare_tokens(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct rare tokens, whose counts must be looked up in the vocabulary."""
        tokens, _, _ = _tokenize(sort_by_id(shard)["text"])
        rare_ids = np.flatnonzero(
            ~pc.is_in(tokens, self.alphabet.frequent).to_numpy(zero_copy_only=False)
        )
        shard_ids = np.full(len(rare_ids), shard["shard"][0].as_py(), np.int32)
        return pa.table(
            {
                "shard": shard_ids,
                "place": rare_ids.astype(np.int32),
                "token": tokens.take(rare_ids),
            }
        )

    def score(self, shard: pa.Table, rare_counts: pa.Table) -> pa.Table:
        """Score a shard's documents given its rare token counts, replacing ``text`` with the score columns."""
        shard = sort_by_id(shard)
        tokens, token_ids, offsets = _tokenize(shard["text"])
        symbols = self.alphabet.symbols(tokens)
        counts = np.append(self.alphabet.counts, 0).take(symbols, mode="clip")
        counts[rare_counts["place"].to_numpy()] = rare_counts["count"].to_numpy()

        def sum_per_text(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values[token_ids], offsets[:-1])

        within_symbol_log_probs = sum_per_text(
            np.log10((counts + 1) / self.masses[symbols])
        )
        return pa.table(
            {
                **{
                    name: shard[name]
                    for name in shard.column_names
                    if name not in ("text", "shard")
                },
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(np.sign(counts)),
                "base_score": sum_per_text(
                    np.log10(
                        (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
                    )
                ),
                "score": self.states.log10_likelihoods(symbols[token_ids], offsets)
                + within_symbol_log_probs,
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained model: a ``vocabulary`` of every training ``token`` and its ``count``, plus the matching ``scorer``."""

    vocabulary: DataFrame
    scorer: Scorer


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BYTES_PER_BATCH):
        tokens, token_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": tokens, "count": np.bincount(token_ids)})


def _build_segments(texts: DataFrame, alphabet: Alphabet, max_tokens: int) -> DataFrame:
    """Encode each text as 16-bit ``symbols`` and split it into rows of at most ``max_tokens``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BYTES_PER_BATCH):
            tokens, token_ids, offsets = _tokenize(batch["text"])
            num_segments = -(-np.diff(offsets) // max_tokens)
            boundaries = np.append(
                np.repeat(offsets[:-1], num_segments)
                + concat_ranges(0, num_segments) * max_tokens,
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "symbols": to_binary(
                        alphabet.symbols(tokens).astype("<u2")[token_ids], boundaries
                    )
                }
            )

    return texts.mapInArrow(encode, "symbols binary")


def _initialize_hmm(
    segments: DataFrame, masses: np.ndarray, states: int
) -> HiddenMarkov:
    """Initialize an HMM with high self-transition probabilities.

    Each state's emissions are biased towards one sampled segment to break symmetry.
    """
    seed_segments = segments.orderBy(xxhash64("symbols")).limit(states).collect()
    emissions = (
        masses
        / masses.sum()
        * np.random.default_rng(0).uniform(0.8, 1.2, (states, len(masses)))
    )
    for row, segment in zip(emissions, seed_segments):
        symbols = np.frombuffer(segment.symbols, "<u2")
        row += np.bincount(symbols, minlength=len(masses)) / max(len(symbols), 100)
    transitions = (
        _SELF_TRANSITION_PROB * np.eye(states) + (1 - _SELF_TRANSITION_PROB) / states
    )
    return HiddenMarkov(
        np.full(states, 1 / states),
        transitions,
        emissions / emissions.sum(axis=1, keepdims=True),
    )


def _baum_welch_step(model: HiddenMarkov, segments: DataFrame) -> HiddenMarkov:
    """Run one Baum-Welch iteration, summing expected counts per partition and then aggregating them by event."""
    num_states, alphabet_size = model.emissions.shape
    shape = (num_states, 1 + num_states + alphabet_size)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            lengths = pc.binary_length(batch["symbols"]).to_numpy() // 2
            for rows in bounded_slices(lengths, _TOKENS_PER_BATCH):
                symbols = from_texts(batch["symbols"][rows])[0].view("<u2")
                counts += model.expected_counts(
                    symbols, lengths_to_offsets(lengths[rows])
                )
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([events, *counts[:, events]], ["event", *state_cols])

    partial_counts = segments.mapInArrow(
        run_e_step,
        ", ".join(["event long", *(f"{name} double" for name in state_cols)]),
    )
    events, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("event").sum(*state_cols).toArrow()
    )
    totals = np.zeros(shape)
    totals[:, events] = sums
    return HiddenMarkov.from_counts(totals)


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    rounds: int = 4,
    frequent_tokens: int = 8192,
    spelling_classes: int = 4096,
    segment_tokens: int = 512,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the HMM on them for ``rounds`` Baum-Welch iterations.

    During training only, texts are split into sequences of at most ``segment_tokens`` to bound the memory used by
    the backward pass. A null text yields only the end token, and duplicate rows are counted each time. With no
    documents, all spelling classes are equally likely.
    """
    if (
        frequent_tokens + spelling_classes > 2**16
        or min(states, spelling_classes, segment_tokens) < 1
    ):
        raise ValueError(
            "a model needs a state, a class, a token per segment, and at most 65,536 symbols"
        )
    texts = select_id_and_text(documents).select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    vocabulary = materialize_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    top_tokens = (
        vocabulary.orderBy(desc("count"), "token").limit(frequent_tokens).toArrow()
    )
    alphabet = Alphabet(
        combine_chunks(top_tokens["token"]),
        top_tokens["count"].to_numpy(),
        spelling_classes,
    )

    symbol_udf = arrow_udf(lambda tokens: pa.array(alphabet.symbols(tokens)), "int")
    symbol_stats = vocabulary.groupBy(symbol_udf("token")).agg(
        F.sum("count"), count("*")
    )
    symbols, token_counts, distinct_counts = (
        column.to_numpy() for column in symbol_stats.toArrow()
    )
    # Reserve one pseudocount per spelling class for out-of-vocabulary tokens.
    masses = (np.arange(alphabet.size) >= len(top_tokens)).astype(np.int64)
    masses[symbols] += token_counts + distinct_counts

    segments = materialize_to_parquet(_build_segments(texts, alphabet, segment_tokens))
    hmm = _initialize_hmm(segments, masses, states)
    for _ in range(rounds):
        hmm = _baum_welch_step(hmm, segments)
    return LanguageModel(
        vocabulary,
        Scorer(
            alphabet, masses, hmm, int(token_counts.sum()), int(distinct_counts.sum())
        ),
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, shard_bytes: int = 2**23
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in vocabulary), ``base_score`` and ``score`` for each input row.

    ``score`` is the exact log10 probability of the whole text under the model. ``base_score`` is a baseline from
    an add-one smoothed unigram model of the same training tokens. A null text yields only the end token, and ids
    pass through unchanged.

    Each shard joins its distinct rare tokens to the vocabulary once. Frequent tokens would be hot keys and are
    excluded from the join.
    """
    scorer = model.scorer

    def score_shards(sharded: DataFrame, num_shards: int) -> DataFrame:
        shards = repartition_evenly(sharded, "shard", num_shards).groupBy("shard")
        rare_tokens = shards.applyInArrow(
            lambda shard: scorer.rare_tokens(shard),
            "shard int, place int, token string",
        )
        rare_counts = repartition_evenly(
            rare_tokens.join(model.vocabulary, "token").drop("token"),
            "shard",
            num_shards,
        )
        schema = StructType(
            [*sharded.drop("text", "shard").schema, *StructType.fromDDL(_SCORE_SCHEMA)]
        )
        return shards.cogroup(rare_counts.groupBy("shard")).applyInArrow(
            lambda shard, counts: scorer.score(shard, counts), schema
        )

    return apply_by_shard(select_id_and_text(documents), shard_bytes, score_shards)
