"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from airledger.runtime import checkpoint

BROADCAST_LIMIT_SETTING = "spark.airledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_MEMORY_EXPANSION_FACTOR = 10
_HOT_KEY_FRACTION = 0.01
_HASHED_BYTES_PER_TASK = 32 * 1024 * 1024

# Aggregate expression giving a conservative estimate of the rows' memory footprint in a hash table.
SIZE_IN_BYTES = "coalesce(sum(64 + octet_length(to_json(struct(*)))), 0)"


def fits_broadcast(df: DataFrame, size_in_bytes: int) -> bool:
    """Return whether ``size_in_bytes`` is within the session's broadcast limit."""
    return size_in_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.selectExpr(SIZE_IN_BYTES).first()[0]


def _is_small(df: DataFrame, size_in_bytes: int | None = None) -> bool:
    return fits_broadcast(
        df, _estimate_size_bytes(df) if size_in_bytes is None else size_in_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the broadcast limit.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would shuffle the other
    side before finding out. A DataFrame over the limit is returned without a hint, so it uses a shuffle join and
    adaptive query execution (AQE) splits any skewed partitions.
    """
    df = checkpoint(df)
    return broadcast(df) if _is_small(df) else df


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    right_size_bytes: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``left_df`` to mitigate skew.

    One narrow scan finds up to 100 keys that may each account for over 1% of the rows. Their rows are spread
    across all tasks, and only the matching rows of ``right_df`` are replicated for each salt value.

    If ``right_df`` has unique keys, pass its measured size as ``right_size_bytes`` to use a shuffle hash join. This
    avoids sorting ``left_df`` and uses enough partitions to keep each hash table small.
    """
    key_hash = xxhash64(*on)
    num_salts = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = key_hash.isin(
        left_df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    salted_df = left_df.withColumn(
        "_salt", when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    )
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    right_df = right_df.withColumn("_salt", exploded_salts)
    join_keys = [*on, "_salt"]
    if right_size_bytes is not None:
        # The hash table cannot spill, so set an explicit partition count to stop AQE from coalescing partitions.
        num_partitions = max(num_salts, right_size_bytes // _HASHED_BYTES_PER_TASK + 1)
        right_df = right_df.repartition(num_partitions, *join_keys).hint("shuffle_hash")
    return salted_df.join(right_df, join_keys, how).drop("_salt")


def join_by_size(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize and measure ``right_df``, then use a broadcast join if it is small or ``salted_join`` otherwise."""
    right_df = checkpoint(right_df)
    return (
        left_df.join(broadcast(right_df), list(on), how)
        if _is_small(right_df)
        else salted_join(left_df, right_df, on, how)
    )


class KeySet:
    """Distinct join keys for filtering large tables, materialized and measured once for reuse."""

    def __init__(self, keys: DataFrame):
        self._keys = checkpoint(keys)
        self._on = keys.columns
        self._size = _estimate_size_bytes(self._keys)
        self._is_small = _is_small(self._keys, self._size)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(df, "semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._join(df, "anti", self._size)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter with ``keep`` to reduce a later shuffle. No-op if the keys are too large to broadcast."""
        return self.keep(df) if self._is_small else df

    def _join(
        self, df: DataFrame, how: str, right_size_bytes: int | None = None
    ) -> DataFrame:
        if self._is_small:
            return df.join(broadcast(self._keys), self._on, how)
        return salted_join(df, self._keys, self._on, how, right_size_bytes)


def join_lookup(
    df: DataFrame,
    code_column: str,
    lookup_df: DataFrame,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Left join ``lookup_df`` on ``code_column``, adding ``value_exprs`` (output name -> lookup table expression).

    Rows with a null or unmatched code are kept and get nulls. The lookup table is broadcast if its file size
    statistics show it is small, which needs no Spark job. Otherwise it is measured, and if it is too large to
    broadcast, hot keys are salted (batch input only).
    """
    lookup_values = lookup_df.selectExpr(
        "iata_code AS _code",
        *(f"{expr} AS {name}" for name, expr in value_exprs.items()),
    )
    stored_bytes = int(
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    keyed_df = df.selectExpr("*", f"{code_column} AS _code")
    if fits_broadcast(
        lookup_values, stored_bytes * _MEMORY_EXPANSION_FACTOR
    ) or _is_small(lookup_values):
        lookup_values = broadcast(lookup_values)
    elif not df.isStreaming:
        return salted_join(keyed_df, lookup_values, ["_code"], "left").drop("_code")
    return keyed_df.join(lookup_values, "_code", "left").drop("_code")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
