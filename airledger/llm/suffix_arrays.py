"""Per-shard suffix array construction and cross-shard merging."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.arrays import uint64_windows, run_offsets, search

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 9
# Up to this size three ranks fit, so fewer sort passes reach the same depth.
SMALL_SHARD_BYTES = 2**16 - 1


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``text``, with ordering guaranteed for the first ``depth`` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling. Suffixes with equal prefixes form a group, ranked by its index in the
    array. Each pass sorts a group by the ranks at successive multiples of the prefix length, packing as many as
    fit into one key. This at least doubles the prefix length. Singleton groups are skipped in later passes.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold {MAX_SHARD_BYTES} bytes, not {size}")
    bits = max(size, SMALL_SHARD_BYTES).bit_length()
    prefix_length = (64 - bits) // 8
    ranks_per_key = (64 - bits) // bits
    mask = (1 << bits) - 1
    keys = (uint64_windows(text)[:size].byteswap() >> (64 - 8 * prefix_length)).view(
        np.int64
    )
    order = np.empty(size, np.int64)
    indices = np.arange(size)
    suffixes = np.arange(size)
    # Rank 0 is the sentinel for positions past the end of the text.
    ranks = np.zeros(size + 1, np.int64)
    while len(indices):
        # Invert positions so that the shorter of two otherwise equal suffixes sorts first.
        keys <<= bits
        keys |= mask - suffixes
        # Groups are already ordered after the first pass, which only the stable sort takes advantage of.
        keys.view(np.uint64).sort(stable=prefix_length > 8)
        order[indices] = suffixes = ~keys & mask
        if prefix_length >= depth:
            break
        keys >>= bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_boundary[:-1]) + 1
        )
        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted]
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= bits
            keys |= ranks[min(offset, size) :].take(suffixes, mode="clip")
        prefix_length *= ranks_per_key
    return order


def compute_lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``depth``.

    This is a vectorized form of Kasai's algorithm, which reuses comparisons: advancing both suffixes by one byte
    reduces their LCP by one. Each run of such pairs needs only one comparison, and all runs are compared
    together, eight bytes at a time.
    """
    size = len(text)
    windows = uint64_windows(text).copy()
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_run_end = text != text.take(predecessors, mode="clip")
    is_run_end |= np.diff(predecessors, append=-1) != 1
    left = np.flatnonzero(is_run_end)
    right = predecessors[left]
    match_lengths = np.zeros(len(left), np.int64)
    active_runs = np.arange(len(left))
    for offset in range(0, depth, 8):
        shifted = windows[min(offset, size) :]
        diff_bits = shifted.take(left[active_runs], mode="clip") ^ shifted.take(
            right[active_runs], mode="clip"
        )
        match_lengths[active_runs] = np.int64(offset) + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        active_runs = active_runs[np.flatnonzero(diff_bits == 0)]
        if not len(active_runs):
            break
    match_ends = left + np.minimum(match_lengths, size - np.maximum(left, right))
    run_ids = np.cumulative_sum(is_run_end, include_initial=True)
    return np.minimum(match_ends[run_ids[order]] - order, depth)


class MergedWindows:
    """Sorted index of the distinct ``width``-byte windows across shards, mapping each to its first owner."""

    def __init__(self, width: int):
        self._width = width
        self._windows = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)
        # Pending windows from the latest shard, materialized only if another shard is merged.
        self._waiting = None

    def _spelled(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            sliding_window_view(text, self._width)[positions]
            .view(self._windows.dtype)
            .ravel()
        )

    def _insert(
        self,
        text: np.ndarray,
        positions: np.ndarray,
        first_owners: np.ndarray,
        indices: np.ndarray | int,
    ) -> None:
        self._windows = np.insert(
            self._windows, indices, self._spelled(text, positions)
        )
        self._owners = np.insert(self._owners, indices, first_owners)

    def merge(
        self, text: np.ndarray, is_window: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Merge a shard and return, for each position, the minimum owner of its window across all shards so far.

        ``is_window`` and ``owners`` have one entry per position. Shards must be merged in ascending owner order.
        """
        order = suffix_array(text, self._width)
        group_ids = np.cumsum(compute_lcp_array(text, order, self._width) < self._width)
        valid_indices = np.flatnonzero(is_window[order])
        order = order[valid_indices]
        group_ids = group_ids[valid_indices]
        first_owners = np.full(len(text) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first_owners, group_ids, owners[order])

        group_starts = run_offsets(group_ids)[:-1]
        positions = order[group_starts]
        distinct_ids = group_ids[group_starts]
        if self._waiting is None:
            self._waiting = text, positions, first_owners[distinct_ids], 0
        else:
            self._insert(*self._waiting)
            indices, found = search(self._windows, self._spelled(text, positions))
            first_owners[distinct_ids[found]] = self._owners[indices[found]]
            self._waiting = (
                text,
                positions[~found],
                first_owners[distinct_ids[~found]],
                indices[~found],
            )

        min_owners = owners.copy()
        min_owners[order] = first_owners[group_ids]
        return min_owners
