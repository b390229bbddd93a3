"""Helpers for reading the flight report stream and starting queries that checkpoint to the lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airledger.runtime import get_cpu_parallelism, is_local
from airledger.schemas import REPORTS, to_ddl
from airledger.sources.lake import Lake, Table

# For queries with one state row per day. Every state partition writes files in each micro-batch, even when empty.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def get_large_state_config(spark: SparkSession) -> dict[str, str]:
    """Return the config for unbounded state: an on-disk RocksDB state store with changelog checkpointing.

    On a cluster, state uses the session's shuffle partition count, which is fixed when the query first starts.
    Local mode uses the core count, since additional state stores bring no benefit on a single machine.
    """
    config = {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        config["spark.sql.shuffle.partitions"] = str(get_cpu_parallelism(spark))
    return config


def read_reports(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream flight reports from Parquet files. ``path`` is a directory or a glob pattern."""
    return (
        spark.readStream.schema(to_ddl(REPORTS))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter,
    lake: Lake,
    table: Table,
    every: str | None,
    overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start the query that maintains ``table``.

    A query copies the session config at startup, so ``overrides`` are applied only while it starts, then reverted.
    """
    lake.create(table)
    writer = writer.option("checkpointLocation", f"{lake.work_path(table)}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf, overrides = lake.spark.conf, overrides or {}
    original_values = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
