"""Forward-backward algorithm for hidden Markov models, vectorized across a batch of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from airledger.llm.arrays import lengths_to_offsets, concat_ranges


def _pack_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Pack sequences in time-major order, with the longest sequence first within each time step.

    Returns the packed symbols, the time step offsets, and the sequence index of each symbol.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    return (
        symbols[offsets[seq_ids] + time_steps].astype(np.intp),
        lengths_to_offsets(batch_sizes).tolist(),
        seq_ids,
    )


@dataclass(frozen=True)
class HiddenMarkov:
    """Initial, transition and emission probabilities of an HMM, with one row per state."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkov":
        """Run the M-step: estimate parameters from summed ``expected_counts``, smoothed with pseudocounts."""
        num_states = len(counts)
        start, transitions, emissions = (
            counts[:, 0] + 1,
            counts[:, 1 : 1 + num_states] + 1,
            counts[:, 1 + num_states :],
        )
        occupancy = emissions.sum(axis=1, keepdims=True) + 1
        emissions = emissions + occupancy / occupancy.sum()
        return cls(
            *(
                table / table.sum(axis=-1, keepdims=True)
                for table in (start, transitions, emissions)
            )
        )

    def _forward(
        self, symbols: np.ndarray, steps: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the filtered state probabilities (alpha) and the scaling factor for each time step.

        The scaling factor is the probability of the current symbol given the preceding ones. Normalizing by it at
        every step prevents underflow regardless of sequence length.
        """
        prior = self.start[:, None]
        transitions_t = self.transitions.T.copy()
        for begin, end in pairwise(steps):
            alpha = self.emissions.take(symbols[begin:end], axis=1)
            alpha *= prior[:, : end - begin]
            scale = np.add.reduce(alpha)
            alpha /= scale
            yield alpha, scale
            prior = transitions_t @ alpha

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        symbols, steps, seq_ids = _pack_time_major(symbols, offsets)
        scales = np.empty(len(symbols))
        for begin, (_, scale) in zip(steps, self._forward(symbols, steps)):
            scales[begin : begin + len(scale)] = scale
        return np.bincount(seq_ids, np.log10(scales), len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step: return one row per state of expected start, transition and emission counts, in that order."""
        symbols, steps, _ = _pack_time_major(symbols, offsets)
        num_states, alphabet_size = self.emissions.shape
        forward = list(self._forward(symbols, steps))
        gamma = np.empty((num_states, len(symbols)))
        transition_sums = np.zeros((num_states, num_states))
        weighted_beta = np.empty((num_states, 0))
        for begin, end in reversed(list(pairwise(steps))):
            (alpha, scale), next_batch_size = forward.pop(), weighted_beta.shape[1]
            transition_sums += alpha[:, :next_batch_size] @ weighted_beta.T
            beta = np.ones_like(alpha)
            np.matmul(self.transitions, weighted_beta, out=beta[:, :next_batch_size])
            np.multiply(alpha, beta, out=gamma[:, begin:end])
            weighted_beta = self.emissions.take(symbols[begin:end], axis=1)
            weighted_beta *= beta
            weighted_beta /= scale
        emission_counts = np.array(
            [np.bincount(symbols, weights, alphabet_size) for weights in gamma]
        )
        return np.column_stack(
            [
                gamma[:, : weighted_beta.shape[1]].sum(axis=1),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )
