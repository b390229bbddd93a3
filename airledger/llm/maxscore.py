"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Each vector is a row of ``id``, ``terms`` and signed integer ``weights``, representing either a text's term impacts
or a quantized embedding with one term per dimension. An inverted index is built for each candidate shard, every
query block is run against every shard, and the per-shard results are merged.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from airledger.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    search,
)
from airledger.llm.shards import repartition_evenly
from airledger.runtime import materialize_to_parquet

# With squared norms below this limit, no score or sum of two partial scores can overflow int64.
_MAX_SCORE = 2**61
_HITS = "query_id long, id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) rows into vectors with weights ``floor(scale * x)``.

    Drops embeddings that are null or contain a component that is null, non-finite or too large for 64-bit scoring.
    """
    scaled = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {scale} * cast(x AS double)) AS scaled"
    )
    return scaled.filter(f"forall(scaled, x -> abs(x) < {_MAX_SCORE})").selectExpr(
        "vec_id AS id",
        "transform(scaled, (x, i) -> i) AS terms",
        "transform(scaled, x -> floor(x)) AS weights",
    )


class InvertedIndex:
    """Posting lists for one shard, with the minimum and maximum weight of each term."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("id")
        self.ids = vectors["id"].to_numpy()
        self._row_terms, self._row_offsets = from_lists(vectors["terms"])
        self._row_weights = from_lists(vectors["weights"])[0]
        order = np.argsort(self._row_terms, kind="stable")
        rows = offsets_to_row_indices(self._row_offsets)[order]
        weights = self._row_weights[order]
        starts = run_offsets(self._row_terms[order])[:-1]
        self._terms = self._row_terms[order[starts]]
        self._postings = list(
            zip(np.split(rows, starts[1:]), np.split(weights, starts[1:]))
        )
        self._lowest = np.minimum.reduceat(weights, starts)
        self._highest = np.maximum.reduceat(weights, starts)

    def _threshold(
        self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the rows with the highest partial scores."""
        num_rows = min(4 * k, len(scores))
        top_rows = np.argpartition(scores, -num_rows)[-num_rows:]
        lengths = self._row_offsets[top_rows + 1] - self._row_offsets[top_rows]
        entries = concat_ranges(self._row_offsets[top_rows], lengths)
        order = np.argsort(terms)
        positions, in_query = search(terms[order], self._row_terms[entries])
        products = (
            self._row_weights[entries]
            * weights[order].take(positions, mode="clip")
            * in_query
        )
        return int(
            np.sort(np.diff(lengths_to_offsets(products)[lengths_to_offsets(lengths)]))[
                -k
            ]
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, breaking ties by ascending id.

        Terms are processed in descending order of upper bound. They are essential, and their posting lists are
        fully scanned, until the remaining bounds sum to less than the threshold. At that point no unseen row can
        enter the top k. Non-essential terms are probed only for rows that can still reach the threshold.
        """
        k = min(k, len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        term_indices, in_index = search(self._terms, terms)
        term_indices = term_indices[in_index]
        query_weights = weights[in_index]
        bounds = np.maximum(
            np.maximum(
                query_weights * self._lowest[term_indices],
                query_weights * self._highest[term_indices],
            ),
            0,
        )
        order = np.argsort(bounds)
        cumulative_bounds = [
            min(total, _MAX_SCORE) for total in accumulate(bounds[order].tolist())
        ]
        pending_terms = list(
            zip(
                term_indices[order].tolist(),
                query_weights[order].tolist(),
                cumulative_bounds,
            )
        )

        threshold = -_MAX_SCORE
        refresh_below = max(cumulative_bounds, default=0) // 2
        while pending_terms and pending_terms[-1][2] >= threshold:
            term_idx, query_weight, remaining_bound = pending_terms.pop()
            rows, row_weights = self._postings[term_idx]
            np.add.at(scores, rows, query_weight * row_weights)
            if remaining_bound < refresh_below:
                threshold = max(threshold, self._threshold(scores, terms, weights, k))
                refresh_below = remaining_bound // 2

        candidate_rows = np.arange(len(scores))
        for term_idx, query_weight, remaining_bound in reversed(pending_terms):
            competitive_idx = np.flatnonzero(scores >= threshold - remaining_bound)
            candidate_rows = candidate_rows[competitive_idx]
            scores = scores[competitive_idx]
            rows, row_weights = self._postings[term_idx]
            positions, has_term = search(rows, candidate_rows)
            scores += query_weight * row_weights.take(positions, mode="clip") * has_term
        top_idx = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidate_rows[top_idx]], scores[top_idx]


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        index = InvertedIndex(candidates)
        (terms, offsets), (weights, _) = from_lists(queries["terms"]), from_lists(
            queries["weights"]
        )
        for query_id, begin, end in zip(
            queries["id"].to_pylist(), offsets, offsets[1:]
        ):
            drop_self_match = exclude_self and query_id in index.ids
            ids, scores = index.top(
                terms[begin:end], weights[begin:end], k + drop_self_match
            )
            query_hits = np.array([np.full(len(ids), query_id), ids, scores])
            hits.append(
                query_hits[:, ids != query_id] if drop_self_match else query_hits
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "cast(id AS long)", "cast(terms AS array<long>)", "cast(weights AS array<long>)"
    )
    valid = typed.filter(
        "id IS NOT NULL AND size(terms) = size(weights) AND size(array_distinct(array_compact(terms))) = size(terms)"
        f" AND aggregate(weights, 0D, (total, w) -> total + cast(w AS double) * w) < {_MAX_SCORE}"
    )
    return materialize_to_parquet(
        valid.groupBy("id")
        .agg(F.min(struct("terms", "weights")).alias("v"))
        .select("id", "v.*")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    shard_rows: int = 2**14,
    block_rows: int = 2**14,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Ties are broken by ascending id, and candidates with no shared terms score 0. With ``exclude_self``, a query
    skips the candidate with the same id. Each tile holds about ``shard_rows`` candidates and ``block_rows``
    queries, hash-partitioned by id so that duplicate vectors do not cause skew. Each shard is shuffled once per
    block and each block once per shard, so equal shard and block sizes minimize shuffle volume.

    Vectors are dropped if they contain nulls or duplicate terms, have different numbers of terms and weights, or
    have a norm too large for 64-bit scores. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    num_blocks = queries.count() // block_rows + 1
    num_shards = candidates.count() // shard_rows + 1

    def group_by_tile(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        replicated = vectors.selectExpr(
            "*",
            f"pmod(xxhash64(id), {num_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        )
        tiled = replicated.selectExpr(
            *vectors.columns, f"int(block * {num_shards} + shard) AS tile"
        )
        return repartition_evenly(tiled, "tile", num_blocks * num_shards).groupBy(
            "tile"
        )

    grouped_queries = group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    tiles = grouped_queries.cogroup(
        group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_self), _HITS
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
