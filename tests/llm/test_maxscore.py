import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airledger.llm import maxscore, queries
from airledger.llm.maxscore import InvertedIndex, quantize, top_k
from airledger.runtime import create_small_df
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"
SPARSE_VECTOR_STRATEGY = st.dictionaries(
    st.integers(0, 11), st.integers(-3, 9) | st.integers(-200, 900)
)


def best(query, candidates, k):
    scores = {
        vec_id: sum(query[term] * vector.get(term, 0) for term in query)
        for vec_id, vector in candidates.items()
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def vectors_to_rows(vectors):
    return [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]


def search_index(query, candidates, k):
    ids, terms, weights = zip(*vectors_to_rows(candidates))
    list_type = pa.list_(pa.int64())
    index = InvertedIndex(
        pa.table(
            {
                "id": ids,
                "terms": pa.array(terms, list_type),
                "weights": pa.array(weights, list_type),
            }
        )
    )
    return list(
        zip(
            *index.top(
                np.array(list(query), np.int64),
                np.array(list(query.values()), np.int64),
                k,
            )
        )
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    SPARSE_VECTOR_STRATEGY,
    st.lists(SPARSE_VECTOR_STRATEGY, min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_single_shard_search_matches_brute_force(query, vectors, k):
    candidates = dict(enumerate(vectors))
    assert search_index(query, candidates, k) == best(query, candidates, k)


def test_long_posting_lists_of_low_impact_terms_are_only_probed(monkeypatch):
    candidates = {
        n: {0: 1 + n % 2, 1: 1, 2: 1, **({3: 50 + n} if n < 10 else {})}
        for n in range(5000)
    }
    query = {0: 1, 1: 1, 2: 1, 3: 1}
    probes = []
    original_search = maxscore.search

    def search_spy(postings, targets):
        probes.append((len(postings), len(targets)))
        return original_search(postings, targets)

    monkeypatch.setattr(maxscore, "search", search_spy)
    assert search_index(query, candidates, 3) == best(query, candidates, 3)
    assert (
        0
        < max(
            num_targets for num_postings, num_targets in probes if num_postings == 5000
        )
        < 10
    )


@pytest.mark.parametrize("exclude_self", [False, True])
def test_top_k_across_shards_and_blocks_matches_brute_force(spark, exclude_self):
    rng = random.Random(0)
    vectors = {
        vec_id: {term: rng.randint(-4, 6) for term in rng.sample(range(30), vec_id % 9)}
        for vec_id in range(-20, 180)
    }
    vectors |= dict.fromkeys(range(200, 300), vectors[8])
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }
    input_dfs = (
        create_small_df(spark, vectors_to_rows(side) * 2, VECTORS_SCHEMA).withColumn(
            "shard", lit(0)
        )
        for side in (query_vectors, vectors)
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in query_vectors.items()
        for rank, hit in enumerate(
            [
                h
                for h in best(query, vectors, 5)
                if h[0] != query_id or not exclude_self
            ][:4],
            start=1,
        )
    ]
    assert_same_rows(
        collect_sorted_rows(
            top_k(*input_dfs, 4, exclude_self, shard_rows=70, block_rows=16)
        ),
        expected,
    )


def test_handles_edge_case_embeddings(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e30, 1.0],
        [1e9, 1.0],
    ]
    rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0]),
        (3, []),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, start=10),
    ]
    vectors_df = quantize(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )
    queries_df = vectors_df.filter("id NOT IN (2, 3)")
    assert collect_sorted_rows(top_k(queries_df, vectors_df, 5)) == [
        (1, 1, 1, 128 * 128 + 1),
        (1, 2, 3, 0),
        (1, 3, 2, -128 * 256),
    ]
    assert (
        top_k(queries_df, vectors_df.limit(0), 5).count()
        == top_k(vectors_df.limit(0), vectors_df, 5).count()
        == 0
    )


def test_nearest_embeddings_matches_duckdb_on_sample(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    create_view_sql = (
        f"CREATE OR REPLACE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = duckdb.sql(
        f"{create_view_sql}; {queries.NEAREST_EMBEDDINGS_SQL}"
    ).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)), expected
    )
