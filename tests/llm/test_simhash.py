import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries, simhash
from airledger.llm.components import EDGE_SCHEMA, find_connected_components
from airledger.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(rows, max_distance=4):
    """Return each row's ID, hex fingerprint and the minimum ID in its connected component."""
    fingerprints, labels = [reference_fingerprint(text) for _, text in rows], list(
        range(len(rows))
    )
    for i in range(len(rows)):
        for j in range(i):
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance:
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    member_ids = lambda label: (
        doc_id
        for (doc_id, _), row_label in zip(rows, labels)
        if row_label == label and doc_id is not None
    )
    return [
        (doc_id, f"{fp:016x}", min(member_ids(label), default=None))
        for (doc_id, _), fp, label in zip(rows, fingerprints, labels)
    ]


def run_simhash_grouping(spark, rows, **options):
    result = simhash.near_duplicate_groups(
        make_documents_df(spark, rows), **options
    ).collect()
    return [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in result
    ]


def generate_near_duplicates(count):
    rows = []
    for i in range(count):
        tokens = words(i % 3, 250).split()
        tokens[i] = "edited"
        rows.append((500 - i, " ".join(tokens)))
    return rows


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 1), st.integers(1, 4))
def test_pigeonring_filter_keeps_all_pairs_within_max_distance(
    bits, slack, keyed_links
):
    ring_filter = simhash.PigeonringFilter(len(bits) + slack, keyed_links)
    xor_diff = sum(1 << bit for bit in bits)
    starts = {start for start, mask in ring_filter.keys() if not xor_diff & mask}
    assert any(
        len(ring_filter.survivors(np.array([xor_diff], np.uint64), start))
        for start in starts
    )


def test_pigeonring_filter_prunes_most_pairs_sharing_only_one_segment():
    xor_diffs = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64) << 12
    assert len(simhash.PigeonringFilter(4, 1).survivors(xor_diffs, 0)) < 5


@pytest.mark.parametrize("options", [{}, {"keyed_links": 1, "block_size": 3}])
def test_groups_match_brute_force(spark, options):
    rows = generate_near_duplicates(120) + EDGE_CASE_ROWS
    expected = brute_force_components(rows)
    assert 12 < len({row[2] for row in expected}) < 100
    assert_same_rows(run_simhash_grouping(spark, rows, **options), expected)


def test_handles_duplicate_group_too_large_to_broadcast(spark, nothing_is_small):
    rows = generate_near_duplicates(60) + [(1000 + i, words(0, 250)) for i in range(60)]
    assert_same_rows(
        run_simhash_grouping(spark, rows, max_distance=3, block_size=4),
        brute_force_components(rows, 3),
    )


def test_connected_components_resolve_long_paths_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr("airledger.llm.components._EDGES_PER_TASK", 4)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    paths = [
        random.Random(base).sample(range(base, base + 40), 40) for base in (-20, 100)
    ]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    expected = [
        (node, min(path)) for path in paths for node in path if node > min(path)
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_connected_components(create_small_df(spark, edges, EDGE_SCHEMA))
        ),
        expected,
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    input_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (5, words(5, 50)),
            (4, words(5, 50).upper()),
            (None, words(5, 50)),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(input_df)
    deduped_rows = collect_sorted_rows(deduped_df)
    assert deduped_df.columns == input_df.columns and set(deduped_rows) <= set(
        collect_sorted_rows(input_df)
    )
    assert [row[0] for row in deduped_rows] == [
        -7,
        4,
        900,
        903,
        904,
        905,
        906,
        906,
        911,
        2**62,
        None,
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_data(spark):
    expected = brute_force_components(read_sample_rows("documents", "doc_id", "text"))
    assert_same_rows(
        collect_sorted_rows(
            queries.near_duplicates(spark, get_sample_data_dir("sf0.001"))
        ),
        expected,
    )
