"""Exact substring deduplication: use suffix arrays to remove text that appears in an earlier document.

A *window* is a substring of ``width`` bytes within one document. Suffix arrays identify duplicate windows, but
merging every pair of shards would be quadratic in the corpus size, so candidate windows are co-located first:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of about half its width. Identical
   windows have the same anchor, and adjacent windows usually share one, so each shard emits relatively few.
2. An anchor found in multiple shards is assigned a *home*: a target bucket derived from the position of its first
   occurrence. A duplicate passage and its original are then shuffled to the same home bucket without being split.
3. Each shard deduplicates its own documents first and shuffles only the remaining text, so it emits a window
   once regardless of the number of copies.
4. Each home bucket is read in ``doc_id`` order. A suffix array is built for each batch of passages and merged
   into the earlier ones by binary search. Small buckets share a suffix array.
5. The positions of duplicate windows are shuffled back to their source shards, where the text is removed.

Hashes are only used for partitioning; windows are always compared byte for byte.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, left, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    from_lists,
    from_texts,
    mix_hashes,
    uint64_windows,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
    combine_chunks,
)
from airledger.llm.shards import (
    apply_by_shard,
    repartition_evenly,
    select_id_and_text,
    sort_by_id,
    rebatch_by_bytes,
)
from airledger.llm.suffix_arrays import SMALL_SHARD_BYTES, MergedWindows

_CHUNK = 2**16
_SUFFIX_ARRAY_BYTES = 2**18
# Limit on the windows routed to a home bucket per source region. More frequent anchors use smaller regions.
_WINDOWS_PER_PLACE = 2**19
_PLACE_BYTES = 2**12
_HOME_COUNT = 2**31
# Anchors above this frequency are hot keys: their windows are partitioned by window hash instead of by anchor.
_HOT_ANCHOR = 2**15
_BY_WINDOW = -1
_NO_HOME = -2

_ANNOUNCED = (
    "bucket int, shard int, anchors array<int>, places array<int>, counts array<int>"
)
_HOMES = "shard int, places array<int>, homes array<int>"
_RUNS = "shard int, start long, windows long"
_PASSAGES = f"{_RUNS}, home int, doc_id long, text binary"
_CUTS = "spans array<struct<start: long, end: long>>, kept binary"


def _window_anchors(text: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor (minimizer) of every ``width``-byte window. Anchors are never zero."""
    ngram_bytes = 8 * max(1, width // 16)
    words = uint64_windows(text).copy()
    num_ngrams = len(text) - ngram_bytes + 1
    hashes = words[:num_ngrams] * GOLDEN_RATIO_64
    for offset in range(8, ngram_bytes, 8):
        hashes += words[offset : offset + num_ngrams]
        hashes *= GOLDEN_RATIO_64
    # Compute a sliding minimum by doubling the range that each entry covers.
    ngrams_per_window = width - ngram_bytes + 1
    covered = 1
    buffer = words
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes, buffer = (
            np.minimum(hashes[:-step], hashes[step:], out=buffer[: len(hashes) - step]),
            hashes,
        )
        covered += step
    hashes |= 1
    return hashes


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``, sped up by presorting the hashes with their indices packed into the low bits."""
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = keys.view(np.int64) & ((1 << index_bits) - 1)
    return order[np.argsort(hashes[order], stable=True)]


def _assign_buckets(origins: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Assign anchors to home buckets based on their first positions (``origins``) and frequencies (``totals``)."""
    # Region sizes are powers of eight, so that adjacent anchors with slightly different totals share a bucket.
    region_bits = (
        np.log2(np.clip(_WINDOWS_PER_PLACE // totals, 1, _PLACE_BYTES)).astype(np.int64)
        // 3
        * 3
    )
    regions = (origins >> region_bits << region_bits).astype(np.uint64)
    return (mix_hashes(regions) % _HOME_COUNT).astype(np.int32)


def _batch_by_bucket(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split passages sorted by ``home`` into batches of one bucket, or as many as fit in a small suffix array.

    The first and last buckets get their own batches because they may continue in an adjacent input batch.
    Negative buckets are never batched with non-negative ones.
    """
    homes = passages["home"].to_numpy()
    bounds = run_offsets(homes)
    sizes = np.diff(from_texts(passages["text"])[1][bounds])
    batch_ends = (
        bounds[chunk.stop]
        for chunk in bounded_slices(sizes, min(SMALL_SHARD_BYTES, _SUFFIX_ARRAY_BYTES))
    )
    split_points = sorted(
        {*bounds[:2], *batch_ends, *bounds[-2:], np.searchsorted(homes, 0)}
    )
    return (passages[begin:end] for begin, end in pairwise(split_points))


class _Shard:
    """A shard's concatenated text, split into segments of consecutive windows that share an anchor."""

    def __init__(self, documents: pa.Table, width: int):
        documents = sort_by_id(documents)
        self.number = documents["shard"][0].as_py()
        self.width = width
        # Rows with a null id sort last and are excluded.
        self.ids = documents["doc_id"].drop_null().to_numpy()
        self.text, self.offsets = from_texts(documents["text"][: len(self.ids)])

        is_window = np.ones(len(self.text), bool)
        tail_lengths = np.minimum(np.diff(self.offsets), width - 1)
        is_window[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        segments = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for begin in range(0, len(self.text) - width + 1, _CHUNK):
            anchors = _window_anchors(
                self.text[begin : begin + _CHUNK + width - 1], width
            )
            anchors *= is_window[begin : begin + len(anchors)]
            bounds = run_offsets(anchors)
            valid = np.flatnonzero(anchors[bounds[:-1]])
            segments.append(
                (
                    begin + bounds[valid],
                    np.diff(bounds)[valid],
                    mix_hashes(anchors[bounds[valid]]),
                )
            )
        self.starts, self.lengths, anchors = map(np.concatenate, zip(*segments))

        # Sort the segments by anchor, then record each distinct anchor's first position and segment count.
        self.by_anchor = _argsort_hashes(anchors)
        anchors = anchors[self.by_anchor]
        self.bounds = run_offsets(anchors)
        self.anchors, self.counts = anchors[self.bounds[:-1]], np.diff(self.bounds)
        self.places = self.starts[self.by_anchor[self.bounds[:-1]]]

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def _stretches_of(
        self, anchors: np.ndarray, homes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[anchors]
        segment_homes = np.full(len(self.starts), _NO_HOME, np.int32)
        segment_homes[self.by_anchor[concat_ranges(self.bounds[anchors], counts)]] = (
            np.repeat(homes, counts)
        )
        segments = np.flatnonzero(segment_homes != _NO_HOME)
        return segments, segment_homes[segments]

    def shared_inside(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments whose anchor occurs in multiple documents of this shard, and their home buckets."""
        anchors = np.flatnonzero(self.counts > 1)
        first_positions = self.places[anchors]
        counts = self.counts[anchors]
        is_shared = self.ids_at(first_positions) < self.ids_at(
            self.starts[self.by_anchor[self.bounds[anchors + 1] - 1]]
        )
        return self._stretches_of(
            anchors[is_shared],
            _assign_buckets(first_positions[is_shared], counts[is_shared]),
        )

    def travelling(self, assignments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments to shuffle and their home buckets, given assignments keyed by first anchor position."""
        home_by_position = np.full(len(self.text), _NO_HOME, np.int32)
        home_by_position[from_lists(assignments["places"])[0]] = from_lists(
            assignments["homes"]
        )[0]
        homes = home_by_position[self.places]
        anchors = np.flatnonzero(homes != _NO_HOME)
        return self._stretches_of(anchors, homes[anchors])

    def windows(
        self, segments: np.ndarray, homes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and home buckets of the segments' windows in bounded chunks."""
        starts = self.starts[segments]
        lengths = self.lengths[segments]
        for chunk in bounded_slices(lengths, _CHUNK):
            yield concat_ranges(starts[chunk], lengths[chunk]), np.repeat(
                homes[chunk], lengths[chunk]
            )

    def window_hashes(self, positions: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(self.width):
            hashes = (hashes + self.text[positions + offset]) * GOLDEN_RATIO_64
        return mix_hashes(hashes)

    def passages(self, positions: np.ndarray, homes: np.ndarray) -> pa.RecordBatch:
        """Build one row, including its text, for each run of consecutive windows with the same home bucket."""
        bounds = run_offsets(positions - np.arange(len(positions)), homes)
        starts = positions[bounds[:-1]]
        sizes = np.diff(bounds) + self.width - 1
        return pa.record_batch(
            {
                "shard": np.full(len(starts), self.number, np.int32),
                "start": starts,
                "windows": np.diff(bounds),
                "home": homes[bounds[:-1]].astype(np.int32),
                "doc_id": self.ids_at(starts),
                "text": to_binary(
                    self.text[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                ),
            }
        )


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side logic for the five deduplication stages."""

    width: int
    shard_count: int
    whole_characters: bool

    def announce(self, documents: pa.Table) -> pa.Table:
        """Emit the first position and count of each distinct anchor in a shard, as one row per anchor bucket."""
        shard = _Shard(documents, self.width)
        buckets = ((shard.anchors >> 32) * self.shard_count >> 32).astype(np.int32)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "shard": np.full(len(offsets) - 1, shard.number, np.int32),
                "anchors": to_lists(shard.anchors.astype(np.int32), offsets),
                "places": to_lists(shard.places.astype(np.int32), offsets),
                "counts": to_lists(shard.counts.astype(np.int32), offsets),
            }
        )

    def assign_homes(self, bucket: pa.Table) -> pa.Table:
        """Assign home buckets to anchors that occur in multiple shards, returning one row per shard."""
        anchors, offsets = from_lists(bucket["anchors"])
        positions = from_lists(bucket["places"])[0]
        counts = from_lists(bucket["counts"])[0]
        # Sorting the anchors packed with their indices is three times as fast as ``argsort``.
        order = (
            np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
            & 0xFFFFFFFF
        )
        sizes = np.diff(run_offsets(anchors[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        shards = bucket["shard"].to_numpy()[offsets_to_row_indices(offsets)[order]]
        positions = positions[order]
        group_starts = lengths_to_offsets(sizes)[:-1]

        origins = np.minimum.reduceat(
            shards.astype(np.int64) << 32 | positions, group_starts
        )
        totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        homes = np.repeat(
            np.where(
                totals > _HOT_ANCHOR, _BY_WINDOW, _assign_buckets(origins, totals)
            ),
            sizes,
        )

        order = (
            np.sort(shards.astype(np.int64) << 32 | np.arange(len(shards))) & 0xFFFFFFFF
        )
        offsets = run_offsets(shards[order])
        return pa.table(
            {
                "shard": shards[order[offsets[:-1]]],
                "places": to_lists(positions[order], offsets),
                "homes": to_lists(homes[order], offsets),
            }
        )

    def dispatch(self, documents: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return the passages of a shard that need to be shuffled to their home buckets.

        Duplicate runs found within the shard are emitted without text, under a negative bucket unique to the shard.
        """
        shard = _Shard(documents, self.width)
        empty_array = np.empty(0, np.int64)
        is_local_duplicate = np.zeros(len(shard.text), bool)
        empty_batch = shard.passages(empty_array, empty_array)
        local_passages = pa.concat_batches(
            [
                empty_batch,
                *(
                    shard.passages(*chunk)
                    for chunk in shard.windows(*shard.shared_inside())
                ),
            ]
        )
        output_tables = [pa.table(empty_batch)]
        for runs in self.compare(
            [local_passages.sort_by([("home", "ascending"), ("doc_id", "ascending")])]
        ):
            is_local_duplicate[
                concat_ranges(runs["start"].to_numpy(), runs["windows"].to_numpy())
            ] = True
            local_home = pa.array(np.full(len(runs), -1 - shard.number, np.int32))
            output_tables.append(pa.table(runs.append_column("home", local_home)))

        for positions, homes in shard.windows(*shard.travelling(assignments)):
            needs_shuffle = ~is_local_duplicate[positions]
            positions = positions[needs_shuffle]
            homes = homes[needs_shuffle]
            is_hot = homes == _BY_WINDOW
            homes[is_hot] = shard.window_hashes(positions[is_hot]) % _HOME_COUNT
            output_tables.append(pa.table(shard.passages(positions, homes)))
        return pa.concat_tables(
            output_tables, promote_options="default"
        ).combine_chunks()

    def compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows from passages sorted by ``home`` and ``doc_id``."""
        chunks = (chunk for batch in batches for chunk in _batch_by_bucket(batch))
        for home, passages in groupby(chunks, lambda chunk: chunk["home"][0].as_py()):
            if home < 0:
                yield from (
                    runs.select(["shard", "start", "windows"]) for runs in passages
                )
            else:
                yield from self._repeated(chunk.sort_by("doc_id") for chunk in passages)

    def _repeated(self, passages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_index = MergedWindows(self.width)
        for batch in rebatch_by_bytes(passages, _SUFFIX_ARRAY_BYTES):
            # Identical passages have the same suffixes, so they share entries in the suffix array.
            encoded = combine_chunks(batch["text"]).dictionary_encode()
            doc_ids = batch["doc_id"].to_numpy()
            (text, bounds), codes = (
                from_texts(encoded.dictionary),
                encoded.indices.to_numpy(),
            )
            sizes = np.diff(bounds)
            first_passage_doc_ids = doc_ids[np.unique(codes, return_index=True)[1]]
            is_window = np.arange(len(text)) <= np.repeat(
                bounds[1:] - self.width, sizes
            )
            first_window_doc_ids = window_index.merge(
                text, is_window, np.repeat(first_passage_doc_ids, sizes)
            )

            positions = concat_ranges(bounds[codes], sizes[codes])
            offsets = lengths_to_offsets(sizes[codes])
            is_duplicate = is_window[positions] & (
                first_window_doc_ids[positions] < np.repeat(doc_ids, sizes[codes])
            )
            starts, ends = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
            )
            row = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "shard": batch["shard"].to_numpy()[row],
                    "start": (batch["start"].to_numpy() - offsets[:-1])[row] + starts,
                    "windows": ends - starts,
                }
            )

    def cut(self, documents: pa.Table, runs: pa.Table) -> pa.Table:
        """Remove duplicate runs from a shard's documents, replacing ``text`` with ``spans`` and ``kept``."""
        documents = sort_by_id(documents)
        runs = runs.sort_by("start")
        text, offsets = from_texts(documents["text"])
        starts = runs["start"].to_numpy()
        ends = starts + runs["windows"].to_numpy() + self.width - 1
        row = np.searchsorted(offsets, starts, "right") - 1
        if self.whole_characters:
            # Extend to UTF-8 character boundaries: a character has up to three continuation bytes (10xxxxxx).
            for _ in range(3):
                starts = starts - ((text[starts] >> 6 == 2) & (starts > offsets[row]))
                ends = ends + (
                    (text.take(ends, mode="clip") >> 6 == 2) & (ends < offsets[row + 1])
                )

        # Merge adjacent or overlapping runs within a document into one span.
        bounds = run_offsets(row, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]
        row = row[bounds[:-1]]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row], ends - offsets[row]], ["start", "end"]
        )
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))

        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(text)]]
        )
        keep_mask = np.repeat(
            np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
        )
        kept_bytes = to_binary(
            text[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        passthrough = documents.drop_columns(["text", "shard"])
        return passthrough.append_column(
            "spans", to_lists(spans, span_offsets)
        ).append_column("kept", kept_bytes)


def _run_stages(sharded: DataFrame, steps: _DedupStages) -> DataFrame:
    def group_by(partition_col: str, df: DataFrame) -> GroupedData:
        return repartition_evenly(df, partition_col, steps.shard_count).groupBy(
            partition_col
        )

    # All three uses of ``shards`` reuse the same shuffle of the documents.
    shards = group_by("shard", sharded)
    anchor_stats = shards.applyInArrow(lambda shard: steps.announce(shard), _ANNOUNCED)
    homes = group_by("bucket", anchor_stats).applyInArrow(
        lambda bucket: steps.assign_homes(bucket), _HOMES
    )
    passages = shards.cogroup(group_by("shard", homes)).applyInArrow(
        lambda a, b: steps.dispatch(a, b), _PASSAGES
    )
    colocated = repartition_evenly(
        passages, "home", steps.shard_count
    ).sortWithinPartitions("home", "doc_id")
    runs = colocated.mapInArrow(steps.compare, _RUNS)
    schema = StructType(
        [*sharded.drop("text", "shard").schema, *StructType.fromDDL(_CUTS)]
    )
    # Passthrough timestamp columns arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return shards.cogroup(group_by("shard", runs)).applyInArrow(
        lambda a, b: steps.cut(a, b).cast(arrow_schema), schema
    )


def _deduplicate_substrings(
    documents: DataFrame, width: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 8 <= width <= _CHUNK:
        raise ValueError(f"width must be between 8 and {_CHUNK} bytes")
    return apply_by_shard(
        documents,
        shard_bytes,
        lambda df, shard_count: _run_stages(
            df, _DedupStages(width, shard_count, whole_characters)
        ),
    )


def find_repeats(
    documents: DataFrame, width: int = 50, shard_bytes: int = 2**23
) -> DataFrame:
    """Find all bytes covered by a ``width``-byte UTF-8 window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``spans`` (the maximal removed ranges as byte offsets, ``end``
    exclusive) and ``kept`` (the remaining bytes, which may contain partial characters). Matches never cross
    document boundaries, may overlap, and are evaluated against the original text.

    Null text is treated as empty. Duplicates within a document or between rows with the same id are kept, since
    neither occurrence has a smaller id. Rows with a null id are left intact and are never matched against.
    """
    return _deduplicate_substrings(
        select_id_and_text(documents), width, shard_bytes, whole_characters=False
    )


def remove_repeats(
    documents: DataFrame, width: int = 50, shard_bytes: int = 2**23
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    A character that partly overlaps a span is removed entirely. Null text stays null, and fully duplicated
    text becomes an empty string.
    """
    # The passthrough struct only records whether the text was null, to avoid shuffling the text twice.
    row = struct("*").withField("text", left("text", lit(0))).alias("row")
    deduplicated = _deduplicate_substrings(
        select_id_and_text(documents, row), width, shard_bytes, whole_characters=True
    )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
