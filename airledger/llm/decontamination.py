"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, text within ``k`` edits of an ``n``-character passage shares at least ``n + 1 - q * (k + 1)``
of its q-grams, and these lie on ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping
diagonal bands (Rasmussen, Stoye and Myers, 2006), using a sliding window over every passage of an item. A passage
is aligned only in bands where its count reaches that bound. The filter has no false negatives.

Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from airledger.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHashes,
    bounded_slices,
    from_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    search,
    to_lists,
    combine_chunks,
)
from airledger.llm.shards import text_slices
from airledger.runtime import checkpoint, materialize_to_parquet

log = logging.getLogger(__name__)

_SPACE, _GAP = 32, 0
_SLOT_BITS = 22
_PLACE = 2**32 - 1
_BYTES_AT_ONCE = 2**18
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**12
_MATCHES = "array<struct<item_id: long, edits: long>>"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for matching a passage of a benchmark item against a document.

    A passage is any window of ``passage_chars`` characters in an item, so partial copies are detected too. A
    shorter item is a single passage. A match allows ``error_rate`` edits per character, but fewer than one per
    ``q`` characters, beyond which the q-gram lemma gives no useful bound.

    Items shorter than ``min_chars`` must match exactly and on word boundaries. Those with fewer than two words
    are skipped, since a match would not be evidence of contamination.
    """

    passage_chars: int = 100
    min_chars: int = 30
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 2 <= self.q <= self.min_chars <= self.passage_chars
            or self.error_rate < 0
        ):
            raise ValueError(
                "2 <= q <= min_chars <= passage_chars must hold, and error_rate must not be negative"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(np.int64),
            length // self.q - 1,
        )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the normalized texts, with leading spaces removed."""
    points = np.frombuffer(
        from_texts(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    char_map = np.zeros(points.max(initial=0) + 1, np.uint32)
    char_map[points] = 1
    for point in np.flatnonzero(char_map).tolist():
        char_map[point] = (
            ord(chr(point).upper().lower()[0]) if chr(point).isalnum() else _SPACE
        )
    points = char_map.take(points)
    after_space = np.append(True, points == _SPACE)
    after_space[offsets] = True
    extra_spaces = np.flatnonzero(after_space[:-1] & (points == _SPACE))
    return np.delete(points, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _count_chars_and_words(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalized text's character count (excluding a trailing space) and word count."""
    lengths = np.diff(offsets)
    spaces = lengths_to_offsets(points == _SPACE)
    char_counts = lengths - (
        (np.append(_GAP, points)[offsets[1:]] == _SPACE) & (lengths > 0)
    )
    return char_counts, spaces[offsets[:-1] + char_counts] - spaces[offsets[:-1]] + (
        char_counts > 0
    )


def _qgram_slots(points: np.ndarray, q: int) -> np.ndarray:
    """Return the hash table slot of the q-gram at each position. Collisions only produce extra candidates."""
    num_qgrams = max(len(points) - q + 1, 0)
    hashes = np.zeros(num_qgrams, np.uint32)
    for offset in range(q):
        hashes += points[offset : offset + num_qgrams]
        hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
    return hashes >> (32 - _SLOT_BITS)


class _PhraseIndex:
    """Hash index for exact matching of short items on word boundaries."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray, min_chars: int):
        self._points, self._starts = points, offsets[:-1]
        self._sizes, num_words = _count_chars_and_words(points, offsets)
        items = np.flatnonzero((self._sizes < min_chars) & (num_words > 1))
        hashes = SpanHashes(points).of(
            self._starts[items], self._starts[items] + self._sizes[items]
        )
        order = np.argsort(hashes)
        self._items = items[order]
        self._hashes = hashes[order]
        self._word_counts = np.unique(num_words[items]).tolist()

    def matches(
        self, text: np.ndarray, row_boundaries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (row, item, 0 edits). Word n-grams are looked up by hash, then compared in full."""
        if not self._word_counts:
            return
        span_hashes = SpanHashes(text)
        word_boundaries = np.flatnonzero(np.diff(text > _SPACE)) + 1
        for num_words in self._word_counts:
            ends = word_boundaries[2 * num_words - 1 :: 2]
            starts = word_boundaries[: 2 * len(ends) : 2]
            bucket_starts, found = search(self._hashes, span_hashes.of(starts, ends))
            bucket_starts = bucket_starts[found]
            starts = starts[found]
            ends = ends[found]
            bucket_sizes = (
                np.searchsorted(self._hashes, self._hashes[bucket_starts], "right")
                - bucket_starts
            )
            for batch in bounded_slices(bucket_sizes * (ends - starts), _HITS_AT_ONCE):
                items = self._items[
                    concat_ranges(bucket_starts[batch], bucket_sizes[batch])
                ]
                pos, lengths = np.repeat(
                    [starts[batch], ends[batch] - starts[batch]],
                    bucket_sizes[batch],
                    axis=1,
                )
                is_match = text[concat_ranges(pos, lengths)] == self._points.take(
                    concat_ranges(self._starts[items], lengths), mode="clip"
                )
                is_match = np.logical_and.reduceat(
                    is_match, lengths_to_offsets(lengths)[:-1]
                ) & (lengths == self._sizes[items])
                yield np.unique(
                    np.column_stack(
                        [
                            np.searchsorted(row_boundaries, pos),
                            items,
                            np.zeros_like(pos),
                        ]
                    )[is_match],
                    axis=0,
                )


class PassageIndex:
    """Positional q-gram index over concatenated benchmark items. Passages are identified by start offset."""

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria):
        self._leak = criteria
        self._item_ids = combine_chunks(items["item_id"])
        self._points, offsets = _normalize_texts(combine_chunks(items["text"]))
        self._phrases = _PhraseIndex(self._points, offsets, criteria.min_chars)
        char_counts, _ = _count_chars_and_words(self._points, offsets)
        self._item_at = offsets_to_row_indices(offsets)
        self._lengths = np.minimum(char_counts, criteria.passage_chars)
        self._first_starts, self._last_starts = (
            offsets[:-1],
            offsets[:-1] + char_counts - self._lengths,
        )
        self._budgets = criteria.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - criteria.q * (self._budgets + 1)
        self._least_needed = self._needed[char_counts >= criteria.min_chars].min(
            initial=criteria.passage_chars
        )
        # A band spans two adjacent bins of diagonals, so a match's entire alignment fits in one band.
        self._bin = int(criteria.edit_budget(criteria.passage_chars)) + 1

        positions = concat_ranges(
            self._first_starts,
            (char_counts - criteria.q + 1) * (char_counts >= criteria.min_chars),
        )
        slots = _qgram_slots(self._points, criteria.q)[positions]
        self._gram_places = positions[np.argsort(slots)]
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << _SLOT_BITS)
        ).astype(np.int32)
        self._slot_is_used = np.diff(self._slot_offsets) > 0

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield q-gram hits as sorted ``band << 32 | item_position`` keys, in both bands covering each diagonal.

        Hits come in bounded batches, from text chunks that overlap by the maximum match length.
        """
        slots = _qgram_slots(text, self._leak.q)
        text_positions = np.flatnonzero(self._slot_is_used.take(slots))
        slot_starts = self._slot_offsets[slots[text_positions]]
        counts = self._slot_offsets[slots[text_positions] + 1] - slot_starts
        for batch in bounded_slices(counts, _HITS_AT_ONCE):
            overlap_end = (
                text_positions[batch.stop - 1] + self._leak.passage_chars + self._bin
            )
            batch = slice(batch.start, np.searchsorted(text_positions, overlap_end))
            item_positions = self._gram_places[
                concat_ranges(slot_starts[batch], counts[batch])
            ]
            keys = (
                np.repeat(text_positions[batch], counts[batch]) - item_positions
            ) // self._bin << 32 | item_positions
            yield np.sort(np.concatenate([keys, keys - (1 << 32)]))

    def _candidates(
        self, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield starts, first diagonals and edit distance lower bounds for (passage, band) pairs with enough hits."""
        q = self._leak.q
        lookahead = hits[self._least_needed - 1 :]
        dense_idx = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self._leak.passage_chars - q
        )
        bands = hits[dense_idx] & ~_PLACE
        items = self._item_at[hits[dense_idx] & _PLACE]
        # Passages containing a hit and enough subsequent hits start within a range. Range bounds never decrease.
        last_hits = hits.take(dense_idx + self._needed[items] - 1, mode="clip")
        lows = np.maximum(
            last_hits - (self._lengths[items] - q), bands + self._first_starts[items]
        )
        highs = np.minimum(hits[dense_idx], bands + self._last_starts[items]) + 1
        lows, highs = lows[lows < highs], highs[lows < highs]
        lows[1:] = np.maximum(lows[1:], highs[:-1])
        for batch in bounded_slices(highs - lows, _HITS_AT_ONCE):
            keys = concat_ranges(lows[batch], highs[batch] - lows[batch])
            num_qgrams = self._lengths[self._item_at[keys & _PLACE]] - q + 1
            num_missing = np.maximum(
                num_qgrams
                - (
                    np.searchsorted(hits, keys + num_qgrams)
                    - np.searchsorted(hits, keys)
                ),
                0,
            )
            yield keys & _PLACE, (keys >> 32) * self._bin, -(-num_missing // q)

    def _align(
        self, text: np.ndarray, starts: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's banded edit distance to the text, exact up to the largest edit budget."""
        lengths = self._lengths[self._item_at[starts]]
        band_width = 2 * self._bin
        passages = self._points.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        text_windows = text.take(
            starts + diagonals + np.arange(len(passages) + band_width)[:, None],
            mode="clip",
        )
        costs = np.zeros(
            (band_width, len(starts)), np.min_scalar_type(len(passages) + band_width)
        )
        edits = np.zeros(len(starts), np.int64)
        last_rows = set(np.unique(lengths - 1).tolist())
        # Any insertion run within the edit budget has a length that is a sum of these powers of two.
        shifts = [1 << power for power in range((self._bin - 1).bit_length())]
        for row, characters in enumerate(passages):
            # Matches and substitutions stay on a diagonal; deletions come from the next, insertions from the previous.
            next_costs = costs + (text_windows[row : row + band_width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = next_costs
            for shift in shifts:
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            if row in last_rows:
                np.copyto(edits, costs.min(axis=0), where=lengths == row + 1)
        return edits

    def _passage_matches(
        self, text: np.ndarray, row_boundaries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (row, item, edits) that include the best passage for every matching (row, item) pair.

        Each pair's most promising candidate is aligned first, followed by any whose lower bound could improve on it.
        """
        for starts, diagonals, bounds in chain.from_iterable(
            map(self._candidates, self._hits(text))
        ):
            items = self._item_at[starts]
            rows = np.searchsorted(
                row_boundaries,
                starts + diagonals + self._bin + self._lengths[items] // 2,
            )
            order = np.lexsort((bounds, items, rows))
            starts, diagonals, bounds, items, rows = np.stack(
                [starts, diagonals, bounds, items, rows]
            )[:, order]
            pair_offsets = run_offsets(rows, items)
            pair_ids = offsets_to_row_indices(pair_offsets)
            top_candidates = pair_offsets[:-1]
            budgets = self._budgets[items[top_candidates]]
            min_edits = budgets + 1
            for pending in top_candidates, np.delete(
                np.arange(len(pair_ids)), top_candidates
            ):
                while len(
                    pending := pending[bounds[pending] < min_edits[pair_ids[pending]]]
                ):
                    batch, pending = np.split(pending, [_BANDS_AT_ONCE])
                    np.minimum.at(
                        min_edits,
                        pair_ids[batch],
                        self._align(text, starts[batch], diagonals[batch]),
                    )
            yield np.column_stack(
                [rows[top_candidates], items[top_candidates], min_edits]
            )[min_edits <= budgets]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text, with the edit distance of each item's best passage."""
        points, offsets = _normalize_texts(texts)
        # Pad between texts so that no alignment can span two of them within the edit budget.
        pad_widths = np.full(len(offsets), 4 * self._bin)
        text = np.insert(points, np.repeat(offsets, pad_widths), _GAP)
        row_boundaries = offsets[1:] + np.cumsum(pad_widths)[1:] - 2 * self._bin
        all_matches = [
            *self._passage_matches(text, row_boundaries),
            *self._phrases.matches(text, row_boundaries),
        ]
        all_matches = np.unique(
            np.concatenate([np.empty((0, 3), np.int64), *all_matches]), axis=0
        )
        rows, items, edits = all_matches[
            run_offsets(all_matches[:, 0], all_matches[:, 1])[:-1]
        ].T
        best_matches = pa.StructArray.from_arrays(
            [self._item_ids.take(items), edits], ["item_id", "edits"]
        )
        return to_lists(best_matches, np.searchsorted(rows, np.arange(len(offsets))))


def _iter_benchmark_blocks(
    benchmark: DataFrame, criteria: ContaminationCriteria, block_chars: int
) -> Iterator[pa.Table]:
    """Collect deduplicated items one block of about ``block_chars`` at a time, and warn if any are unsearchable."""
    items = benchmark.selectExpr(
        "cast(item_id AS long)", "coalesce(make_valid_utf8(text), '') AS text"
    )
    items = checkpoint(items.distinct())
    num_blocks = (
        items.select(F.sum(F.length("text") + 8)).first()[0] or 0
    ) // block_chars + 1
    num_items = num_skipped = 0
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        char_counts, word_counts = _count_chars_and_words(
            *_normalize_texts(combine_chunks(block["text"]))
        )
        num_items += len(block)
        num_skipped += np.count_nonzero(
            (char_counts < criteria.min_chars) & (word_counts < 2)
        )
        yield block
    if num_skipped:
        message = "%d of %d benchmark items are not searched: they are empty or one word of under %d characters"
        log.warning(message, num_skipped, num_items, criteria.min_chars)


def _add_matches(
    rows: DataFrame, items: pa.Table, criteria: ContaminationCriteria
) -> DataFrame:
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = None
        for texts in batches:
            index = index or PassageIndex(items, criteria)
            yield pa.concat_arrays(
                [index.matches(chunk) for chunk in text_slices(texts, _BYTES_AT_ONCE)]
            )

    return rows.withColumn(
        "matches",
        concat(
            "matches", arrow_udf(match_batches, _MATCHES)(make_valid_utf8("row.text"))
        ),
    )


def _with_matches(
    documents: DataFrame, blocks: Iterable[pa.Table], criteria: ContaminationCriteria
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``matches``.

    Runs one pass per block, so a task holds only one block's index in memory.
    """
    rows = documents.select(
        struct("*").alias("row"), array().cast(_MATCHES).alias("matches")
    )
    for block_id, items in enumerate(blocks):
        rows = _add_matches(
            materialize_to_parquet(rows) if block_id else rows, items, criteria
        )
    return rows


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Flag documents that contain benchmark text.

    Returns one row per input row with ``doc_id``, ``contaminated`` and ``matches``, a sorted array of
    (``item_id``, ``edits``) structs.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is sent to tasks in blocks of about ``block_chars``
    characters, and documents are never shuffled. Null and empty texts match nothing, benchmark items are
    deduplicated, and null or duplicate ids pass through unchanged. Logs a warning with the number of items
    skipped under ``criteria``.
    """
    rows = _with_matches(
        documents.select("doc_id", "text"),
        _iter_benchmark_blocks(benchmark, criteria, block_chars),
        criteria,
    )
    return rows.selectExpr(
        "row.doc_id",
        "size(matches) > 0 AS contaminated",
        "sort_array(matches) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all input columns."""
    rows = _with_matches(
        documents, _iter_benchmark_blocks(benchmark, criteria, block_chars), criteria
    )
    return rows.filter("size(matches) = 0").select("row.*")
