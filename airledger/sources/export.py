"""Export a table as files that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, desc_nulls_last

from airledger.operators.ordering import sort_rows
from airledger.runtime import get_cpu_parallelism

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in numeric order.
MAX_FILES = 100_000


def export_sorted(
    df: DataFrame,
    order_by: Sequence[Column],
    exports_dir: str,
    name: str,
    file_count: int | None = None,
) -> str:
    """Write the DataFrame as sorted Parquet files of roughly equal size and return the output directory.

    Overwrites any existing export of the same name; nothing else in ``exports_dir`` is modified.
    ``file_count`` defaults to the number of input files, with at least one per core.
    """
    if file_count is None:
        file_count = min(
            max(len(df.inputFiles()), get_cpu_parallelism(df.sparkSession), 2),
            MAX_FILES,
        )
    if not 1 <= file_count <= MAX_FILES or not name.isidentifier():
        raise ValueError(
            f"an export has a plain name and between 1 and {MAX_FILES} files"
        )
    output_dir = f"{exports_dir.rstrip('/')}/{name}"
    writer = sort_rows(df, order_by, file_count).write.options(
        compression="snappy", maxRecordsPerFile=0
    )
    writer.mode("overwrite").parquet(output_dir)
    return output_dir


def export_by_arrival_delay(
    flights: DataFrame, exports_dir: str, file_count: int | None = None
) -> str:
    """Export flights sorted by descending arrival delay, then by airline, with nulls last."""
    order_by = [desc_nulls_last("arrival_delay"), asc_nulls_last("airline")]
    return export_sorted(
        flights, order_by, exports_dir, "worst_arrivals_first", file_count
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, adding 1-based ``file_no`` and ``row_in_file`` columns."""
    export_df = spark.read.parquet(path)
    indexed_df = export_df.selectExpr(
        "_metadata.file_name AS _file", "_metadata.row_index + 1 AS row_in_file", "*"
    )
    # Small enough to broadcast: one row per file, so at most MAX_FILES rows.
    file_numbers_df = (
        indexed_df.select("_file")
        .distinct()
        .selectExpr("_file", "row_number() OVER (ORDER BY _file) AS file_no")
    )
    return indexed_df.join(broadcast(file_numbers_df), "_file").selectExpr(
        "file_no", "row_in_file", *export_df.columns
    )
