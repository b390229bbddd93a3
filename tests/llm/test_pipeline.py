import corpus_pipeline
from airledger.functions.sql import aliased_columns
from airledger.runtime import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import get_sample_data_dir


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize_to_parquet(
            stage(spark, docs_df, data_dir)
        )
    return results


def test_each_stage_changes_only_targeted_documents(spark, token_ids):
    (item,), passage = read_sample_rows("benchmark", "text", scale="sf0.01")[0], words(
        20, 60
    )
    rows = [
        # Synthetic abusive text to trigger the toxicity filter.
        (1, f"{words(1, 50)} stupid pathetic idiot, worthless moron, loser"),
        (2, words(2, 900)),
        (3, words(2, 900) + " indeed"),
        (4, f"{words(4, 200)}<{passage}>"),
        (5, f"{words(5, 200)}[{passage}]"),
        (6, f"{words(6, 50)} {item}"),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    *filtered_dfs, packed_df = run_stages(
        spark, docs_df, get_sample_data_dir("sf0.01")
    ).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    texts_by_stage = [
        dict(df.filter("doc_id BETWEEN 1 AND 6").select("doc_id", "text").collect())
        for df in filtered_dfs
    ]
    assert [sorted(texts_by_id) for texts_by_id in texts_by_stage] == [
        [2, 3, 4, 5, 6],
        [2, 4, 5, 6],
        [2, 4, 5, 6],
        [2, 4, 5],
    ]
    assert texts_by_stage[3] == {2: rows[1][1], 4: rows[3][1], 5: f"{words(5, 200)}[]"}

    retained_rows = filtered_dfs[3].collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in retained_rows
    )
    assert sum(piece.length for piece in packed_df.collect()) == sum(
        len(token_ids(row.text)) + 1 for row in retained_rows
    )


def test_filter_stages_preserve_extra_columns_of_any_type(spark):
    extra_columns = {
        "seen_at": "timestamp'2015-03-01 12:00:00'",
        "tags": "map('a', array(1, NULL))",
        "nested": "named_struct('text', date'2015-01-01', 'price', 1.25)",
    }
    docs_df = make_documents_df(spark, [(1, words(1, 80)), (2, words(2, 80))]).select(
        "*", *aliased_columns(extra_columns)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(
            stage(spark, docs_df, get_sample_data_dir("sf0.001")).collect()
        ) == sorted(docs_df.collect())


def test_empty_input(spark):
    results = run_stages(
        spark, make_documents_df(spark, []), get_sample_data_dir("sf0.001")
    )
    assert [df.count() for df in results.values()] == [0] * 5


def test_packs_most_sample_documents(spark):
    packed_df = corpus_pipeline.run(spark, get_sample_data_dir("sf0.001"))
    assert (
        0.6
        <= packed_df.select("doc_id").distinct().count()
        / len(read_sample_rows("documents", "doc_id"))
        <= 0.9
    )
