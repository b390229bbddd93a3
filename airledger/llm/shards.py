"""Split a corpus into shards and batches that fit in task memory, regardless of corpus or partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from airledger.llm.arrays import bounded_slices
from airledger.operators.combining import salted_join
from airledger.runtime import materialize_to_parquet

# Estimated row size excluding text, so that shards and batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32
_SHARDS_PER_TASK = 32
# Maximum fraction of a shard that duplicates of one row may occupy before the input is deduplicated.
_REPEATS_SHARE = 1 / 8


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def apply_by_shard(
    documents: DataFrame,
    shard_bytes: int,
    compute: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Shard the documents and replace ``text`` with the columns that ``compute`` derives from the ids and texts.

    ``compute`` receives the rows with a ``shard`` column (about ``shard_bytes`` of text per shard) and the shard
    count. It must pass through all columns except ``text`` and ``shard``, and its results must not depend on how
    many times a row occurs.

    Shards are assigned by hashing id and text, which spreads copied texts and large sources evenly and is
    deterministic across task retries. Rows with the same id and text always hash to the same shard. If they would
    cause skew, only distinct rows are computed, and a salted join maps the results back to the duplicates.
    """
    row_hash = xxhash64("doc_id", "text")
    row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
    sizes = documents.groupBy(row_hash).agg(
        F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("total")
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = (
        sizes.selectExpr("sum(total)", "sum(once)", "max(total - once)")
        .fillna(0)
        .first()
    )

    def shard_and_compute(df: DataFrame, text_bytes: int) -> DataFrame:
        shard_count = text_bytes // shard_bytes + 1
        return compute(
            df.withColumn("shard", pmod(row_hash, lit(shard_count)).cast("int")),
            shard_count,
        )

    if max_duplicate_bytes <= _REPEATS_SHARE * shard_bytes:
        return shard_and_compute(documents, total_bytes)
    keyed = documents.withColumn(
        "row_key", concat_ws(":", sha2("text", 256), col("doc_id").cast("string"))
    )
    results = shard_and_compute(
        materialize_to_parquet(keyed.select("doc_id", "text", "row_key").distinct()),
        distinct_bytes,
    )
    return salted_join(
        keyed.drop("text"), results.drop("doc_id"), ["row_key"], "inner"
    ).drop("row_key")


def repartition_evenly(
    df: DataFrame, partition_col: str, shard_count: int
) -> DataFrame:
    """Repartition by an integer id column, such as the shard id, distributing the ids evenly across tasks.

    Hash partitioning on so few keys would leave some tasks idle and overload others. The partition count scales
    with ``shard_count`` to bound the load per task, regardless of ``spark.sql.shuffle.partitions``.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(shard_count, max(shuffle_partitions, shard_count // _SHARDS_PER_TASK)),
        partition_col,
    )


def sort_by_id(shard: pa.Table) -> pa.Table:
    """Sort a shard deterministically, so that positions refer to the same content in every pass."""
    return shard.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a text column into consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return (
        texts[rows] for rows in bounded_slices(_estimate_row_bytes(texts), max_bytes)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with at most ``max_bytes`` of ``text``. An oversized row gets its own table."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = _estimate_row_bytes(batch["text"])
        for rows in bounded_slices(row_bytes, max_bytes):
            if buffer and buffered_bytes + row_bytes[rows].sum() > max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += row_bytes[rows].sum()
    if buffer:
        yield pa.Table.from_batches(buffer)
