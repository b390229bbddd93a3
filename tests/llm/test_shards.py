from collections import Counter

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from airledger.llm.language_model import score_documents, train_language_model
from airledger.llm.repeats import remove_repeats
from airledger.llm.shards import apply_by_shard, repartition_evenly, select_id_and_text
from airledger.runtime import materialize_to_parquet
from tests.llm.corpus import make_documents_df, words
from tests.support import assert_same_rows, collect_sorted_rows

SHARD_BYTES = 8_000
PASSAGE = words(0, 30)
UNIQUE_ROWS = [(doc_id, words(doc_id, 30)) for doc_id in range(10, 110)]
SKEWED_ROWS = [
    *UNIQUE_ROWS,
    *[
        (1, f"<{PASSAGE}>"),
        (2, f"[{PASSAGE}]"),
        (None, PASSAGE),
        (None, None),
        (None, ""),
    ]
    * 100,
]


@pytest.mark.parametrize("ids", [range(1000, 1500), [7] * 500, [None] * 500])
def test_duplicates_do_not_skew_shards_regardless_of_id(spark, ids):
    def compute_shard_sizes(sharded_df, _num_shards):
        return sharded_df.withColumn(
            "held", expr("sum(length(text)) OVER (PARTITION BY shard)")
        ).drop("text", "shard")

    rows = UNIQUE_ROWS + [(doc_id, PASSAGE) for doc_id in ids]
    sizes = apply_by_shard(
        select_id_and_text(make_documents_df(spark, rows)),
        SHARD_BYTES,
        compute_shard_sizes,
    ).collect()
    assert Counter(doc_id for doc_id, _ in sizes) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(shard_size for _, shard_size in sizes) < 2 * SHARD_BYTES


def test_duplicate_rows_have_same_spans_removed_and_preserve_other_columns(
    spark, nothing_is_small
):
    docs_df = materialize_to_parquet(
        make_documents_df(spark, SKEWED_ROWS).withColumn(
            "row_key", monotonically_increasing_id()
        )
    )
    expected_df = docs_df.withColumn("text", expr("if(doc_id = 2, '[]', text)"))
    assert_same_rows(
        collect_sorted_rows(remove_repeats(docs_df, shard_bytes=SHARD_BYTES)),
        collect_sorted_rows(expected_df),
    )


def test_duplicate_row_scores_match_single_shard_scores(spark, nothing_is_small):
    docs_df = make_documents_df(spark, SKEWED_ROWS)
    model = train_language_model(docs_df, rounds=0, frequent_tokens=5)
    assert_same_rows(
        collect_sorted_rows(score_documents(docs_df, model, SHARD_BYTES)),
        collect_sorted_rows(score_documents(docs_df, model)),
    )


def test_repartition_evenly_produces_equal_sized_partitions(spark):
    repartitioned_df = repartition_evenly(
        spark.range(640).selectExpr("int(id) AS tile"), "tile", 640
    )
    assert collect_sorted_rows(
        repartitioned_df.groupBy(spark_partition_id()).count()
    ) == [(partition_id, 32) for partition_id in range(20)]
