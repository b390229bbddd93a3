import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.errors import MissingSourceError, ValidationError
from airledger.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_delta,
    insert_delta,
    update_delta,
)
from airledger.llm.tokenizing import Encoder, TokenizerFile
from airledger.runtime import create_small_df
from airledger.sources import files
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows

WHITESPACE_CHARS = " \n\t\r\x1c\x85  ᠎   　"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "  ",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "12",
    "!",
    "🙂",
]
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.definition)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals [1]"))


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    tokens = encoder.encode(pa.array(texts, pa.string()))
    expected = list(map(token_ids, texts))
    assert [tokens.ids(slice(i, i + 1)).tolist() for i in range(len(texts))] == expected
    assert tokens.lengths().tolist() == list(map(len, expected))


def test_word_splitting_preserves_token_ids_across_unicode_characters(
    encoder, token_ids
):
    texts = [
        f"a{c} \nb {c}{c}  c{c}\n\n{c} d{c}e {c}, f{c}s"
        for c in map(chr, range(0x3100))
    ]
    tokens = encoder.encode(pa.array(texts))
    assert tokens.ids(slice(0, len(texts))).tolist() == [
        token for text in texts for token in token_ids(text)
    ]


def test_loads_alternate_tokenizer_and_raises_on_missing_file(spark, tokenizer):
    word_bpe = TokenizerFile.read(
        spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    text = "Two  WORDS\nand a few more"
    expected = (
        Tokenizer.from_str(word_bpe.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(word_bpe.definition).encode(pa.array([text])).ids(slice(0, 1)).tolist()
        == expected
    )
    assert word_bpe.version != tokenizer.version
    with pytest.raises(MissingSourceError):
        TokenizerFile.read(spark, "/no/such/tokenizer.json")


def test_incremental_totals_match_full_recount(spark, rollup, tokenizer, token_ids):
    sample = read_sample_rows("documents", "doc_id", "text")
    truncated = [(doc_id + 1, text[:40]) for doc_id, text in sample[50:80]]
    get_counts = lambda rows: count_tokens(make_documents_df(spark, rows), tokenizer)
    rollup.commit("load", insert_delta(get_counts(sample + EDGE_CASE_ROWS)))
    rollup.commit(
        "edit",
        delete_delta(get_counts(sample[:50])),
        update_delta(get_counts(sample[50:80]), get_counts(truncated)),
    )

    expected = defaultdict(lambda: np.zeros(3, int))
    for row in make_documents_df(
        spark, truncated + sample[80:] + EDGE_CASE_ROWS
    ).collect():
        expected[row.source, row.lang, tokenizer.version] += (
            1,
            len(token_ids(row.text)),
            len((row.text or "").encode()),
        )
    assert_same_rows(
        collect_sorted_rows(rollup.totals()),
        [(*key, *sums.tolist()) for key, sums in expected.items()],
    )


def test_commit_is_idempotent_and_retryable_after_failure(spark, rollup, monkeypatch):
    delta = insert_delta(
        create_small_df(spark, [("web", "en", "v1", 5, None)], COUNTS_SCHEMA)
    )
    assert rollup.commit("2026-01/a b", delta) and rollup.commit(7, delta)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *_: 1 / 0)
        rollup.commit(3, delta)
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 2, 10, 0)]
    assert [
        rollup.commit(batch_id, delta) for batch_id in (3, "2026-01/a b", "7", 3)
    ] == [True, False, False, False]
    assert rollup.batches() == ["2026-01/a b", "7", "3"]
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 3, 15, 0)]


def test_recount_migrates_tokenizer_version_and_rejects_reapplication(spark, rollup):
    old_df, new_df = (
        create_small_df(spark, [row], COUNTS_SCHEMA)
        for row in [(None, "en", "v1", 5, 9), (None, "en", "v2", 4, 9)]
    )
    rollup.commit(1, insert_delta(old_df))
    rollup.commit(2, update_delta(old_df, new_df))
    with pytest.raises(ValidationError, match="never counted"):
        rollup.commit(3, update_delta(old_df, new_df))
    assert collect_sorted_rows(rollup.totals()) == [(None, "en", "v2", 1, 4, 9)]
    assert collect_sorted_rows(rollup.totals(commits=1)) == [
        (None, "en", "v1", 1, 5, 9)
    ]


def test_concurrent_commit_conflict_fails_without_losing_updates(
    spark, rollup, monkeypatch
):
    def move_after_concurrent_commit(*args):
        monkeypatch.undo()
        rollup.commit("theirs", delta)
        files.move(*args)

    delta = insert_delta(
        create_small_df(spark, [("web", "en", "v1", 5, 9)], COUNTS_SCHEMA)
    )
    monkeypatch.setattr(files, "move", move_after_concurrent_commit)
    with pytest.raises(OSError):
        rollup.commit("ours", delta)
    assert rollup.commit("ours", delta) and collect_sorted_rows(rollup.totals()) == [
        ("web", "en", "v1", 2, 10, 18)
    ]


def test_handles_empty_input(spark, rollup, tokenizer):
    assert rollup.totals().count() == 0
    assert (
        rollup.commit(
            1, insert_delta(count_tokens(make_documents_df(spark, []), tokenizer))
        )
        and rollup.totals().count() == 0
    )
