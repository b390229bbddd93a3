import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries, repeats, suffix_arrays
from airledger.llm.suffix_arrays import compute_lcp_array, suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abab", b"\0" * 9, b"a" * 30]), max_size=40
).map(b"".join)


def brute_force_remove_repeats(rows, width=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, width=50, **options):
    results = repeats.find_repeats(
        make_documents_df(spark, rows), width, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, width))


def generate_overlapping_docs(count):
    rng = random.Random(1)
    source_texts = [words(seed, 30, "abcé日") for seed in range(12)]
    sample_fragments = lambda: (
        rng.choice(source_texts)[rng.randrange(100) :][: rng.randrange(90)]
        for _ in range(6)
    )
    return [
        (doc_id, "".join(sample_fragments()))
        for doc_id in rng.sample(range(800), count)
    ]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(BYTES_STRATEGY, st.sampled_from([8, 20, 48, 50, 2000]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, shard_bytes", [(50, 2**23), (50, 1500), (8, 4000), (33, 300)]
)
def test_matches_brute_force_for_any_shard_size(spark, width, shard_bytes):
    assert_matches_brute_force(
        spark, generate_overlapping_docs(80), width, shard_bytes=shard_bytes
    )


def test_suffix_arrays_are_merged_across_many_small_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SUFFIX_ARRAY_BYTES", 200)
    monkeypatch.setattr(repeats, "_CHUNK", 70)
    assert_matches_brute_force(spark, generate_overlapping_docs(80), shard_bytes=8000)


def test_hot_passage_is_partitioned_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_HOT_ANCHOR", 5)
    rows = [
        (
            n,
            f"{words(n % 9, 5)}{words(99, 7)}{words(n % 7, 5)}{words(n, 9)}{words(98, 20)}",
        )
        for n in range(90)
    ]
    assert_matches_brute_force(spark, rows, shard_bytes=2000)


def test_duplicates_are_sorted_once_and_small_buckets_share_a_suffix_array(monkeypatch):
    input_sizes = []

    def suffix_array_spy(text, depth):
        input_sizes.append(len(text))
        return suffix_array(text, depth)

    monkeypatch.setattr(suffix_arrays, "suffix_array", suffix_array_spy)
    passages = pa.RecordBatch.from_pylist(
        [
            {
                "shard": copy_id,
                "start": 100 * bucket,
                "home": bucket,
                "doc_id": copy_id,
                "text": words(bucket, 40).encode()[:100],
            }
            for bucket in range(30)
            for copy_id in range(20)
        ]
    )
    runs = pa.Table.from_batches(
        repeats._DedupStages(50, 20, False).compare([passages])
    ).to_pylist()
    expected = [
        (copy_id, 100 * bucket, 51) for bucket in range(30) for copy_id in range(1, 20)
    ]
    assert_same_rows([tuple(run.values()) for run in runs], expected)
    assert sum(input_sizes) == 30 * 100 and len(input_sizes) <= 3


def test_bucket_can_span_multiple_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_matches_brute_force(spark, generate_overlapping_docs(200), shard_bytes=8000)


@pytest.mark.parametrize("size", [2**16 - 1, 2**16, 2**17])
def test_suffix_array_at_sort_key_layout_boundaries(size):
    rng = random.Random(size)
    text = b"".join(
        rng.choices([b"\0" * 23, b"\xff" * 31, b"ab", b"\x80"], k=size // 8)
    )[:size]
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, 50)
    prefixes = [text[start : start + 50] for start in order]
    assert sorted(order) == list(range(size)) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, 50).tolist() == expected_lcp


def test_min_width_is_inclusive_and_matches_do_not_cross_documents(spark):
    text = words(1, 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[:49] + "#"),
        (4, f"#{text[:50]}#"),
        (5, text[70:130]),
    ]
    spans_by_doc = dict(
        repeats.find_repeats(make_documents_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    assert {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in spans_by_doc.items()
        if spans
    } == {4: [(1, 51)]}


@pytest.mark.parametrize("shard_bytes", [2**23, 50_000])
def test_handles_edge_case_rows(spark, shard_bytes):
    duplicates = [(1000 + i, text) for i, (_, text) in enumerate(EDGE_CASE_ROWS)]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + duplicates, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "x" * 80)]])
def test_handles_empty_input_null_text_and_null_id(spark, rows):
    assert_matches_brute_force(spark, rows)
    assert repeats.remove_repeats(make_documents_df(spark, rows)).count() == len(rows)


def test_removal_preserves_columns_and_utf8_character_boundaries(spark):
    passage = words(3, 30)
    docs_df = make_documents_df(
        spark, [(1, f"é{passage}é"), (2, f"a©{passage}èz"), (3, passage), (4, None)]
    )
    deduped_df = repeats.remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df.drop("text")
    ) == collect_sorted_rows(docs_df.drop("text"))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, f"é{passage}é"),
        (2, "az"),
        (3, ""),
        (4, None),
    ]


def test_repeated_passages_matches_brute_force_on_sample(spark):
    expected = []
    for doc_id, spans, remaining_bytes in brute_force_remove_repeats(
        read_sample_rows("documents", "doc_id", "text")
    ):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        collect_sorted_rows(
            queries.repeated_passages(spark, get_sample_data_dir("sf0.001"))
        ),
        expected,
    )
