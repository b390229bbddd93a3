"""Spark session utilities: shared scratch space, checkpoints and concurrent actions."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.errors import ConfigurationError
from airledger.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for 12 monthly partitions and the unknown-month partition, with some headroom.
_MAX_CONCURRENT_WRITERS = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it is then given a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty directory under the checkpoint directory and return its path."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_dirs(spark, scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory as Parquet and read it back.

    Prefer this to ``checkpoint`` for data as large as the flights table: Parquet is smaller and allows column pruning.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "rows")
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing one small file per input split."""
    return df.hint("rebalance")


@contextmanager
def concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so partitioned writes send each row directly to its partition's file.

    Otherwise Spark sorts each task's rows by partition, even if they all share one, and buffers them uncompressed
    to do so. Each open file needs its own buffer, so use this for data already clustered by partition. A task
    that reaches the writer limit falls back to sorting its remaining rows.
    """
    previous_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)
    spark.conf.set(
        MAX_CONCURRENT_WRITERS_KEY, int(previous_limit) or _MAX_CONCURRENT_WRITERS
    )
    try:
        yield
    finally:
        spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, previous_limit)


def create_single_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, except that file scans read only one split per task."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        session.conf.set(key, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def get_cpu_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small data.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Returns each item's result, in the order of ``items``. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
