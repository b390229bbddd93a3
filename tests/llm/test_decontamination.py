import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import decontamination, queries
from airledger.llm.decontamination import (
    ContaminationCriteria,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from airledger.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import collect_sorted_rows, get_sample_data_dir

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(passages, text):
    """Return the minimum edit distance from any equal-length passage to any substring of ``text``, by full alignment."""
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for passage_chars in zip(*passages):
        mismatches = text_chars != np.array(passage_chars)[:, None]
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
    return costs.min()


def brute_force_matches(text, items, criteria):
    normalize = lambda raw: re.sub(r"[\W_]+", " ", raw.lower()).lstrip()
    for item_id, item in enumerate(normalize(item).rstrip() for item in items):
        last_start = max(len(item) - criteria.passage_chars, 0)
        passages = [
            item[start : start + criteria.passage_chars]
            for start in range(last_start + 1)
        ]
        edits = min_edit_distance(passages, normalize(text))
        if len(item) >= criteria.min_chars and edits <= criteria.edit_budget(
            len(passages[0])
        ):
            yield {"item_id": item_id, "edits": edits}
        elif " " in item and f" {item} " in f" {normalize(text)} ":
            yield {"item_id": item_id, "edits": 0}


def corrupt_text(text, num_edits, rng):
    """Apply random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "É", ", "])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    "leak, hits_at_once",
    [(ContaminationCriteria(), 2**20), (ContaminationCriteria(40, 12, 0.2, 3), 50)],
)
def test_index_matches_brute_force_alignment(monkeypatch, leak, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = [
        words(seed, count, "abcdé") for seed, count in enumerate([1, 4, 8, 15, 25, 45])
    ] + ["ab" * 40]
    texts = []
    for i in range(250):
        item = rng.choice(items)
        context = [
            words(100 + i + side, rng.randrange(3) * 9, "abcdé") for side in range(2)
        ]
        texts.append(
            corrupt_text(
                item[rng.randrange(4) :], rng.randrange(len(item) // 3 + 1), rng
            ).join(context)
        )
    expected = [list(brute_force_matches(text, items, leak)) for text in texts]
    assert 50 < sum(map(bool, expected)) < 220
    index = PassageIndex(pa.table({"item_id": range(len(items)), "text": items}), leak)
    assert index.matches(pa.array(texts)).to_pylist() == expected


def test_finds_quote_at_any_item_offset():
    item = "".join(random.Random(0).choices("abcdefghij", k=300))
    quotes = [f"Before {item[start : start + 100]} after" for start in range(201)]
    index = PassageIndex(
        pa.table({"item_id": [7], "text": [item]}), ContaminationCriteria()
    )
    assert index.matches(pa.array(quotes)).to_pylist() == [
        [{"item_id": 7, "edits": 0}]
    ] * len(quotes)


@pytest.mark.parametrize(
    "leak, at_once",
    [
        (ContaminationCriteria(), 2**12),
        (ContaminationCriteria(40, 12, 0.2, 3), 50),
        (ContaminationCriteria(40, 12, 0.0, 4), 50),
    ],
)
def test_edited_quotes_report_minimum_edit_distance(monkeypatch, leak, at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", at_once // 2)
    rng = random.Random(1)
    items = [words(seed, 40, "abcdé") for seed in range(2)]
    texts = []
    for _ in range(60):
        item = rng.choice(items)
        length = leak.passage_chars + rng.randrange(-5, 25)
        start = rng.randrange(len(item) - length + 1)
        texts.append(
            corrupt_text(
                item[start : start + length],
                rng.randrange(2 * leak.edit_budget(length) + 2),
                rng,
            )
        )
    expected = [list(brute_force_matches(text, items, leak)) for text in texts]
    assert 10 < sum(map(bool, expected)) < len(texts)
    index = PassageIndex(pa.table({"item_id": range(len(items)), "text": items}), leak)
    assert index.matches(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("block_chars", [2**21, 400])
def test_handles_partial_matches_reformatted_text_and_edge_cases(spark, block_chars):
    item, other_item = words(1, 60), words(2, 15)[:80]
    items = [
        (1, item),
        (1, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "One"),
        (6, words(6, 60)),
    ]
    rows = [
        (1, f"{words(11, 90_000)} {item}"),
        (2, item.upper().replace(" ", ",\n ")),
        (3, f"{words(12, 30)} {item[70:230]}"),
        (4, other_item[:40]),
        (5, other_item[40:]),
        (6, f"{other_item} {item}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows, 1)
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    results = find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    ).collect()
    matches_by_doc = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in results
        if row.contaminated
    }
    assert len(results) == len(rows) and matches_by_doc == {
        1: [1],
        2: [1],
        3: [1],
        6: [None, 1],
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs_df) if row[0] not in matches_by_doc
    ]


def test_short_items_match_exactly_on_word_boundaries():
    items = [
        "Who wrote Émile?",
        "who wrote émile",
        "a b",
        "Who wrote it first?",
        "One",
        "",
        None,
    ]
    expected_ids = {
        "Quiz: WHO wrote\n'Émile'? Nobody knows.": [0, 1],
        "a b": [2],
        "a b, a b: who wrote it first": [2, 3],
        "who wrote émiles": [],
        "who wrote emile": [],
        "aa b": [],
        "who wrote": [],
        "émile": [],
        "One": [],
        "": [],
        None: [],
    }
    index = PassageIndex(
        pa.table({"item_id": range(len(items)), "text": items}), ContaminationCriteria()
    )
    expected_matches = [
        [{"item_id": item_id, "edits": 0} for item_id in ids]
        for ids in expected_ids.values()
    ]
    assert index.matches(pa.array(list(expected_ids))).to_pylist() == expected_matches
    assert [
        index.matches(pa.array([text], pa.string())).to_pylist()[0]
        for text in expected_ids
    ] == expected_matches


def test_drops_short_item_matches_and_logs_skipped_item_count(spark, caplog):
    items = [
        (1, "Who wrote Émile?"),
        (2, "One!"),
        (2, "One!"),
        (3, "?"),
        (4, None),
        (5, "y" * 30),
    ]
    docs_df = make_documents_df(
        spark, [(1, "So who wrote Émile, then?"), (2, "One")], 1
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs_df, create_small_df(spark, items, ITEMS_SCHEMA)
        ).collect()
    ] == [2]
    assert "3 of 5 benchmark items are not searched" in caplog.text


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS),
        create_small_df(spark, [], ITEMS_SCHEMA),
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            make_documents_df(spark, []),
            create_small_df(spark, [(1, words(1, 30))], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_contamination_flags_sample_documents_containing_an_item(spark):
    items = [
        text.lower()
        for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = sorted(
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in rows
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, get_sample_data_dir("sf0.01")).drop(
                "matches"
            )
        )
        == expected
    )
