"""Sorting, ranking and row numbering without shuffling a whole table or a hot key into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc_nulls_first,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from airledger.functions.sql import asc_nulls_last
from airledger.operators.combining import KeySet
from airledger.runtime import materialize_to_parquet
from airledger.schemas import DATE_COLUMNS

SCHEDULE_ORDER = (*DATE_COLUMNS, "scheduled_departure")


def sort_rows(
    df: DataFrame, order_by: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Sort rows globally by range partitioning and then sorting within partitions.

    ``orderBy`` sends all rows with equal sort keys to one task. Using the source partition ID as a shuffle
    tiebreaker reduces that skew and stays deterministic when a task is retried.
    """
    salted = df.withColumn("_source", spark_partition_id())
    partition_args = [partitions] if partitions else []
    return (
        salted.repartitionByRange(*partition_args, *order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
    )


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, nulls first, using the ``ties`` columns as tiebreakers."""
    return df.orderBy(desc_nulls_first(measure), *asc_nulls_last(*ties)).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")


def filter_max_per_group(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Keep the rows with the maximum ``measure`` in each group, or the whole group if all its values are null.

    A ranking window would shuffle a group's ties into one task. Joining back the maxima avoids that.
    """
    # Wrap the columns in a struct for null-safe equality.
    join_key = struct(key, measure).alias("_pair")
    maxima = KeySet(df.groupBy(key).agg(F.max(measure).alias(measure)).select(join_key))
    return maxima.keep(df.select("*", join_key)).drop("_pair")


def add_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Prepend a column of consecutive 1-based row numbers that follow the current row order.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. The data
    is materialized to freeze the partitioning, because range boundaries can change on recomputation.
    """
    materialized = materialize_to_parquet(
        df.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offsets = (
        materialized.groupBy("_part")
        .agg(count("*").alias("size"), F.max("_row").alias("last"))
        .selectExpr("_part", "sum(size) OVER (ORDER BY _part) - last AS _shift")
    )
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    return materialized.join(broadcast(offsets), "_part").selectExpr(
        f"_row + _shift AS {output_column}", *(f"`{column}`" for column in df.columns)
    )


def with_flight_ids(flights: DataFrame) -> DataFrame:
    """Add a sequential ``id`` column in schedule order.

    All other columns act as tiebreakers, so the IDs do not depend on input order or partitioning.
    """
    tiebreakers = [column for column in flights.columns if column not in SCHEDULE_ORDER]
    return add_row_numbers(
        sort_rows(flights, asc_nulls_last(*SCHEDULE_ORDER, *tiebreakers)), "id"
    )
