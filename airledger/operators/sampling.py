"""Uniform random sampling with an exact sample size."""

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.functions.sql import asc_nulls_last
from airledger.operators.ordering import add_row_numbers, sort_rows
from airledger.runtime import checkpoint, compact_partitions


def parquet_row_id_exprs(df: DataFrame) -> tuple[str, str]:
    """Return SQL expressions for a Parquet row's file path, relative to the table root, and its row index.

    Together they distinguish duplicate rows, regardless of input splits or table location.
    """
    paths = [path.split("/") for path in df.inputFiles()]
    depth = max(map(len, paths), default=0) - len(os.path.commonprefix(paths))
    return (
        f"substring_index(_metadata.file_path, '/', {-max(depth, 1)})",
        "_metadata.row_index",
    )


def sample_exact(
    df: DataFrame, size: int, id_exprs: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    ``id_exprs`` must uniquely identify each row, e.g. a key or ``parquet_row_id_exprs``. They are hashed
    with the seed to give each row a deterministic sort key, and the rows with the lowest hashes are
    selected. ``draw_no`` numbers them from 1, so any prefix is also a uniform sample.

    Rows with a hash above a rejection threshold are filtered out during the scan (Meng 2013), so only
    slightly more than ``size`` rows are shuffled. Raises ``ValidationError`` if too few remain; with unique
    IDs the probability is below 1e-20.
    """
    if size < 1:
        raise ValueError("a sample needs at least one row")
    neg_log_failure_prob = 20 * math.log(10)
    expected_candidates = (
        size
        + neg_log_failure_prob
        + math.sqrt(neg_log_failure_prob**2 + 2 * neg_log_failure_prob * size)
    )
    total_rows = df.count()
    fraction = expected_candidates / max(total_rows, 1)
    hash_threshold = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    hashed = df.selectExpr("*", f"xxhash64({seed:d}L, {', '.join(id_exprs)}) AS _lot")
    candidates = checkpoint(
        compact_partitions(hashed.filter(f"_lot <= {hash_threshold}L"))
    )
    if candidates.count() < min(size, total_rows):
        raise ValidationError(
            f"too few rows were drawn; do {', '.join(id_exprs)} really differ between all rows?"
        )
    sorted_candidates = sort_rows(candidates, asc_nulls_last("_lot"))
    return (
        add_row_numbers(sorted_candidates, "draw_no")
        .filter(f"draw_no <= {size:d}")
        .selectExpr(*df.columns, "draw_no")
    )
