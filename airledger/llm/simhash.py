"""SimHash near-duplicate detection, with candidate pairs filtered by the pigeonring principle.

The 64 bits are split into a ring of ``m`` segments. If two fingerprints are within Hamming distance ``d``, there is
a starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits (Qin
and Xiao, 2018). With ``m = d + 1`` the thresholds are 0, 1, 2 and so on. The first thresholds are enforced by the
shuffle key and the rest are checked on the candidate pairs, before all 64 bits are compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from airledger.llm.arrays import (
    bounded_slices,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from airledger.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from airledger.operators.combining import join_by_size
from airledger.runtime import materialize_to_parquet

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 2**18


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the space-joined shingles, including duplicates. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return arrow_udf(compute_fingerprints, "long")(text)


@dataclass(frozen=True)
class PigeonringFilter:
    """Candidate filter for fingerprint pairs within Hamming distance ``max_distance``.

    ``keyed_links`` is the chain length enforced by the shuffle key. At distance 4, a length of 1 gives each
    fingerprint 5 keys of 13 bits, 3 gives 25 keys of 26 bits, and 4 gives 70 keys of 32 bits.
    """

    max_distance: int = 4
    keyed_links: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32 or self.keyed_links < 1:
            raise ValueError(
                "max_distance must be between 0 and 31, and keyed_links at least 1"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def _mask(self, start: int, halves: Iterable[int]) -> int:
        """Build a bitmask for the given half-segments, indexed around the ring from segment ``start``."""
        num_halves = 2 * self.segments
        positions = ((2 * start + half) % num_halves for half in halves)
        return sum(
            (1 << 64 * (pos + 1) // num_halves) - (1 << 64 * pos // num_halves)
            for pos in positions
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, bitmask) pairs. Fingerprints that satisfy a chain match on at least one of its masks.

        The first segment must match exactly. The next ``n`` segments differ in at most ``n`` bits, so at least
        ``n`` of their halves match.
        """
        extra_segments = min(self.keyed_links, self.segments) - 1
        return [
            (start, self._mask(start, (0, 1, *halves)))
            for start in range(self.segments)
            for halves in combinations(range(2, 2 + 2 * extra_segments), extra_segments)
            if all(half < 2 * n + 2 for n, half in enumerate(halves, start=1))
        ]

    def survivors(self, bit_diffs: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of the XORed pairs whose chains from segment ``start`` are all within their thresholds."""
        candidates = np.arange(len(bit_diffs))
        for length in range(2, self.segments):
            distances = np.bitwise_count(
                bit_diffs[candidates] & self._mask(start, range(2 * length))
            )
            candidates = candidates[
                distances <= length * self.max_distance // self.segments
            ]
        return candidates

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning forest edges for the matching ``left`` and ``right`` fingerprints of each block pair."""
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = from_lists(
                batch["left"]
            ), from_lists(batch["right"])
            union_find = UnionFind(left, right)
            row_indices = offsets_to_row_indices(left_offsets)
            left_nodes = union_find.numbers(left)
            right_nodes = union_find.numbers(right)
            for start in range(self.segments):
                probes = np.flatnonzero(batch["start"].to_numpy()[row_indices] == start)
                right_starts = right_offsets[row_indices[probes]]
                counts = np.diff(right_offsets)[row_indices[probes]]
                for chunk in bounded_slices(counts, _PAIRS_PER_BATCH):
                    a = np.repeat(probes[chunk], counts[chunk])
                    b = concat_ranges(right_starts[chunk], counts[chunk])
                    bit_diffs = (left[a] ^ right[b]).view(np.uint64)
                    matches = self.survivors(bit_diffs, start)
                    matches = matches[
                        np.bitwise_count(bit_diffs[matches]) <= self.max_distance
                    ]
                    union_find.link(left_nodes[a[matches]], right_nodes[b[matches]])
            yield union_find.edges()


def _candidate_block_pairs(
    fingerprints: DataFrame, ring_filter: PigeonringFilter, block_size: int
) -> DataFrame:
    """Group distinct fingerprints that share a key into pairs of blocks, each of up to roughly ``block_size``.

    Larger buckets are hashed into multiple blocks. Every block pair (``tile``) is emitted, so no candidate is missed.
    """
    keys = [
        struct(lit(start), lit(int(np.uint64(mask).astype(np.int64))))
        for start, mask in ring_filter.keys()
    ]
    keyed = fingerprints.select(
        "fingerprint", inline(array(*keys)).alias("start", "mask")
    )
    keyed = keyed.selectExpr(
        "fingerprint", "start", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    large_buckets = (
        keyed.groupBy("bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    replicated = (
        join_by_size(keyed, large_buckets, ["bucket"], "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
    )
    tiled = replicated.selectExpr(
        "fingerprint",
        "start",
        "bucket",
        "least(block, other) * blocks + greatest(block, other) AS tile",
        "cast(sign(block - other) AS tinyint) AS side",
    )
    block_pairs = (
        tiled.repartition("bucket", "tile")
        .groupBy("start", "bucket", "tile")
        .agg(
            expr("collect_list(fingerprint) FILTER (WHERE side <= 0)").alias("left"),
            expr("collect_list(fingerprint) FILTER (WHERE side >= 0)").alias("right"),
            count("*").alias("members"),
        )
    )
    return block_pairs.filter("members > 1").select("start", "left", "right")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    keyed_links: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components by linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash`` (to distinguish rows with the same id), ``fingerprint``,
    ``group`` (the group's smallest fingerprint) and ``component_id`` (its smallest ``doc_id``). Fingerprints are
    deduplicated before matching. ``keyed_links`` and ``block_size`` affect performance only.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Rows with a null id are also matched,
    and ``component_id`` is null only if every id in the group is null.
    """
    ring_filter = PigeonringFilter(max_distance, keyed_links)
    key_cols = col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    fingerprints = materialize_to_parquet(
        documents.select(
            *key_cols, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    edges = _candidate_block_pairs(
        fingerprints.select("fingerprint").distinct(), ring_filter, block_size
    ).mapInArrow(ring_filter.link, EDGE_SCHEMA)
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    grouped = join_by_size(fingerprints, roots, ["fingerprint"], "left")
    grouped = materialize_to_parquet(
        grouped.select(
            *fingerprints.columns, coalesce("root", "fingerprint").alias("group")
        )
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    joined = join_by_size(grouped, group_stats.filter("members > 1"), ["group"], "left")
    return joined.select(
        *grouped.columns, coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept; a null id is kept only if the group has no other id. Ties are broken by
    the smallest text hash, and rows with the same id and text are deduplicated.
    """
    min_id_rows = near_duplicate_groups(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    canonical = min_id_rows.groupBy("group", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    keyed = documents.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed.join(
        canonical.select(struct("doc_id", "text_hash").alias("key")), "key", "semi"
    ).select("row.*")
