"""Streaming jobs that maintain tables of individual flight reports."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airledger.operators.analysis import ARRIVAL_COLUMNS
from airledger.operators.enrichment import ENRICHED_COLUMNS, enrich_flights
from airledger.operators.ordering import filter_max_per_group
from airledger.operators.quality import require_unique_codes
from airledger.plans import bronze, gold
from airledger.schemas import FLIGHTS, REPORTS
from airledger.sources.lake import Lake, Table
from airledger.streaming.runner import get_large_state_config, start

ENRICHED_REPORTS = Table(
    gold.LAYER, "enriched_reports", {"record_id": "bigint", **ENRICHED_COLUMNS}
)
DISTINCT_REPORTS = Table(bronze.LAYER, "distinct_reports", FLIGHTS)
WORST_ARRIVALS = Table(
    gold.LAYER,
    "worst_arrivals",
    {name: REPORTS[name] for name in ("record_id", *ARRIVAL_COLUMNS)},
)


def _create_append_writer(df: DataFrame, lake: Lake, table: Table) -> DataStreamWriter:
    """Create a writer for Spark's file sink, whose metadata log commits each batch atomically and exactly once."""
    return df.writeStream.format("parquet").options(
        path=lake.writable_path(table), compression="snappy"
    )


def enrich_reports(
    lake: Lake,
    reports: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append every report, with its airline and airport names, to ``enriched_reports``."""
    require_unique_codes(airlines, airports)
    enriched_df = enrich_flights(reports, airlines, airports, keep=("record_id",))
    return start(
        _create_append_writer(enriched_df, lake, ENRICHED_REPORTS),
        lake,
        ENRICHED_REPORTS,
        every,
    )


def _deduplicate_within_partition(reports: DataFrame) -> DataFrame:
    """Deduplicate by ``digest`` on the map side, so that a heavily duplicated report does not skew the shuffle.

    Streaming ``dropDuplicates`` has no map-side step. Best effort: only the previous Arrow batch's digests are kept.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_digests = None
        for batch in batches:
            digests = batch["digest"].unique()
            new_digests = (
                digests
                if prev_digests is None
                else digests.filter(pc.invert(pc.is_in(digests, prev_digests)))
            )
            yield batch.take(pc.index_in(new_digests, batch["digest"]))
            prev_digests = digests

    return reports.mapInArrow(deduplicate_batches, reports.schema)


def deduplicate_reports(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each version of a flight to ``distinct_reports``.

    Duplicates can arrive months after the original, so there is no watermark. The state store keeps one SHA-256
    digest per version on disk, and each micro-batch looks up only its own digests.
    """
    # Adding zero normalizes -0.0 to 0.0.
    exprs = [
        f"{name} + 0D AS {name}" if data_type == "double" else name
        for name, data_type in FLIGHTS.items()
    ]
    hashed_df = reports.selectExpr(*exprs).selectExpr(
        "*", "unhex(sha2(to_json(struct(*)), 256)) AS digest"
    )
    writer = _create_append_writer(
        _deduplicate_within_partition(hashed_df)
        .dropDuplicates(["digest"])
        .drop("digest"),
        lake,
        DISTINCT_REPORTS,
    )
    return start(
        writer, lake, DISTINCT_REPORTS, every, get_large_state_config(lake.spark)
    )


def track_worst_arrivals(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``worst_arrivals``: the reports with each airline's maximum arrival delay so far.

    The target table is the only state. Each micro-batch is merged into it and the result is deduplicated,
    so replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        combined_df = lake.read_for_update(WORST_ARRIVALS).unionByName(batch_df)
        lake.rewrite(
            WORST_ARRIVALS,
            filter_max_per_group(combined_df, "airline", "arrival_delay").distinct(),
        )

    arrivals_df = reports.filter("arrival_delay IS NOT NULL").selectExpr(
        *WORST_ARRIVALS.columns
    )
    return start(
        arrivals_df.writeStream.foreachBatch(merge_batch), lake, WORST_ARRIVALS, every
    )
