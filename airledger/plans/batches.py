"""Incremental batch loads into the Bronze flights table with exactly-once semantics.

Appended rows carry their batch number and record ID, so the table is the source of truth for what is loaded. A small
stats file in its directory avoids a scan: new batches are appended, and batches with matching stats are skipped.
The table is read only after an interrupted run, or when a batch is redelivered with different records.
"""

import json
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.functions.sql import all_present, aliased_columns
from airledger.operators.cleaning import conform
from airledger.operators.quality import require_columns, require_non_empty
from airledger.plans import bronze
from airledger.schemas import FLIGHTS, REPORTS, REQUIRED_COLUMNS
from airledger.sources import files
from airledger.sources.lake import Lake

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = {name: REPORTS[name] for name in ("batch_no", "record_id")}

# The Bronze flights table with lineage columns, which are null for rows from the initial load.
BATCHED_FLIGHTS = replace(bronze.FLIGHTS, columns={**_LINEAGE_COLUMNS, **FLIGHTS})

# Row count and record ID checksum per batch. Rows with a null lineage column are grouped under None.
BatchStats = dict[int | None, tuple[int, int]]
_EMPTY_STATS = (0, 0)


@dataclass(frozen=True)
class BatchReport:
    """The number of rows a batch added and the table's resulting row count."""

    batch_no: int
    rows_added: int
    total_rows: int


def _compute_batch_stats(df: DataFrame) -> BatchStats:
    group_keys = aliased_columns(
        {"batch_no": f"if({all_present(_LINEAGE_COLUMNS)}, batch_no, NULL)"}
    )
    metrics = aliased_columns(
        {"rows": "count(*)", "checksum": "bit_xor(xxhash64(record_id))"}
    )
    return {
        batch_no: (count, checksum)
        for batch_no, count, checksum in df.groupBy(*group_keys).agg(*metrics).collect()
    }


def _batch_stats_path(lake: Lake) -> str:
    """Return the stats file path, inside the table directory so that overwriting the table removes it."""
    return f"{lake.writable_path(bronze.FLIGHTS)}/_batches"


def _save_batch_stats(lake: Lake, stats: BatchStats) -> None:
    files.write_marker(
        lake.spark, _batch_stats_path(lake), json.dumps(list(stats.items()))
    )


def _load_batch_stats(lake: Lake) -> BatchStats:
    saved = json.loads(files.read_marker(lake.spark, _batch_stats_path(lake)) or "[]")
    return {
        batch_no: tuple(stats) for batch_no, stats in saved
    } or _compute_batch_stats(lake.read(BATCHED_FLIGHTS))


def run_initial_load(lake: Lake, flights: DataFrame) -> None:
    """Overwrite the table with ``flights``, discarding all earlier batches, as the Bronze job does."""
    require_columns("flights", flights.columns, REQUIRED_COLUMNS["flights"])
    require_non_empty("flights", flights)
    lake.replace(bronze.FLIGHTS, conform(flights, FLIGHTS))
    _save_batch_stats(lake, {None: (lake.measure(bronze.FLIGHTS).rows, 0)})


def _append_missing(lake: Lake, batch_no: int, records: DataFrame) -> tuple[int, int]:
    """Append the missing records of a partially loaded batch and return their row count and checksum."""
    missing = records.join(
        lake.read(BATCHED_FLIGHTS).filter(f"batch_no = {batch_no:d}"),
        "record_id",
        "anti",
    )
    added_stats = _compute_batch_stats(missing).get(batch_no, _EMPTY_STATS)
    if added_stats != _EMPTY_STATS:
        lake.append(BATCHED_FLIGHTS, missing)
    return added_stats


def append_batches(lake: Lake, reports: DataFrame) -> list[BatchReport]:
    """Append the records in ``reports`` that are not yet loaded, one ``batch_no`` at a time in ascending order.

    The input is read once and written to a staging directory partitioned by batch.
    """
    require_columns(
        "the batch", reports.columns, (*_LINEAGE_COLUMNS, *REQUIRED_COLUMNS["flights"])
    )
    if lake.is_partitioned(bronze.FLIGHTS):
        raise ValidationError(
            "these flights are kept current by merging reports, so none can be appended"
        )
    reports = conform(reports, BATCHED_FLIGHTS.columns)
    loaded_stats = _load_batch_stats(lake)
    results = []
    with files.staging_directory(
        lake.spark, lake.work_path(bronze.FLIGHTS)
    ) as staging_path:
        reports.write.partitionBy("batch_no").mode("append").parquet(staging_path)
        reports = lake.spark.read.schema(reports.schema).parquet(staging_path)
        incoming_stats = _compute_batch_stats(reports)
        if not incoming_stats:
            raise ValidationError("the batch has no rows")
        if None in incoming_stats:
            raise ValidationError(
                f"{incoming_stats[None][0]} reports lack a batch_no or record_id"
            )

        # Invalidate the stats while loading, so a rerun after a failure recomputes them from the table.
        _save_batch_stats(lake, {})
        for batch_no, added_stats in sorted(incoming_stats.items()):
            records, existing_stats = reports.filter(
                f"batch_no = {batch_no:d}"
            ), loaded_stats.get(batch_no, _EMPTY_STATS)
            if existing_stats == _EMPTY_STATS:
                lake.append(BATCHED_FLIGHTS, records)
            else:
                added_stats = (
                    _EMPTY_STATS
                    if added_stats == existing_stats
                    else _append_missing(lake, batch_no, records)
                )
            loaded_stats[batch_no] = (
                existing_stats[0] + added_stats[0],
                existing_stats[1] ^ added_stats[1],
            )
            results.append(
                BatchReport(
                    batch_no,
                    added_stats[0],
                    sum(count for count, _ in loaded_stats.values()),
                )
            )
            log.info("%s", results[-1])
        _save_batch_stats(lake, loaded_stats)
    return results
