"""Tests for the built-in queries on empty and all-null input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airledger.llm import queries
from tests.support import get_sample_data_dir

# Expected row count per query when every input table has two all-null rows.
NULL_INPUT_ROW_COUNTS = {
    queries.near_duplicates: 2,
    queries.repeated_passages: 2,
    queries.archived_pages: 2,
    queries.url_verdicts: 2,
    queries.language_model_scores: 2,
    queries.benchmark_contamination: 2,
    queries.toxicity_verdicts: 2,
    queries.packed_pieces: 2,
    queries.nearest_embeddings: 0,
    corpus_pipeline.run: 1,
}


@pytest.mark.parametrize("null_rows", [0, 2])
@pytest.mark.parametrize("query", NULL_INPUT_ROW_COUNTS)
def test_handles_empty_and_all_null_tables(spark, tmp_path, query, null_rows):
    for table_name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(
            f"{get_sample_data_dir('sf0.001')}/{table_name}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist([{}] * null_rows, schema),
            tmp_path / f"{table_name}.parquet",
        )
    assert len(query(spark, str(tmp_path)).collect()) == (
        NULL_INPUT_ROW_COUNTS[query] if null_rows else 0
    )
