"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.queries import streams
from airledger.schemas import REPORTS
from airledger.sources.dataset import read_table, get_table_path
from airledger.streaming import corrected_kpis, daily, ingest, reports
from airledger.streaming.runner import read_reports
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_report,
    collect_sorted_rows,
    write_files,
)

LOOKUP_TABLES = ("airlines", "airports")
JOBS = {
    daily.track_daily_kpis: (daily.DAILY_KPIS, streams.REPORTED_DAILY_SQL, ()),
    daily.monitor_quality: (
        daily.REPORT_QUALITY,
        streams.REPORT_QUALITY_SQL,
        LOOKUP_TABLES,
    ),
    reports.enrich_reports: (
        reports.ENRICHED_REPORTS,
        streams.ENRICHED_REPORTS_SQL,
        LOOKUP_TABLES,
    ),
    reports.deduplicate_reports: (
        reports.DISTINCT_REPORTS,
        streams.DISTINCT_REPORTS_SQL,
        (),
    ),
    reports.track_worst_arrivals: (
        reports.WORST_ARRIVALS,
        streams.WORST_REPORTED_ARRIVALS_SQL,
        (),
    ),
    corrected_kpis.track_corrected_kpis: (
        corrected_kpis.CORRECTED_KPIS,
        streams.CORRECTED_KPIS_SQL,
        (),
    ),
}


def delete_last_commit(lake, table):
    """Delete the latest checkpoint commit to simulate a crash after the write, so the batch is replayed."""
    commits_dir = (
        Path(lake.work_path(table).removeprefix("file:")) / "checkpoint" / "commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    spark, lake, awkward_data, tmp_path, job
):
    table, expected_sql, lookup_tables = JOBS[job]
    records = pq.read_table(get_table_path(awkward_data, "flight_batches"))
    permutation = random.Random(1).sample(range(len(records)), len(records))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(batches):
        for name, batch in batches.items():
            pq.write_table(batch, landing_dir / f"{name}.parquet")
        stream_df = read_reports(spark, str(landing_dir), files_per_batch=1)
        job(
            lake,
            stream_df,
            *(read_table(spark, awkward_data, name) for name in lookup_tables),
        ).awaitTermination()

    write_and_run(
        {
            "first": records.take(permutation[0::3]),
            "second": records.take(permutation[1::3]),
        }
    )
    delete_last_commit(lake, table)
    write_and_run(
        {"third": records.take(permutation[2::3]), "empty": records.slice(0, 0)}
    )

    assert_matches_sql(
        spark.table(lake.identifier(table)).select(*table.columns),
        expected_sql,
        awkward_data,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_correction_retracts_previous_report_and_stale_report_is_ignored(spark, lake):
    def apply_and_get_kpis(*rows):
        corrected_kpis.apply_batch(
            lake, spark.createDataFrame(make_arrow_table(REPORTS, rows))
        )
        return [
            row[3:]
            for row in collect_sorted_rows(lake.read(corrected_kpis.CORRECTED_KPIS))
        ]

    assert apply_and_get_kpis(make_report(5, minute=1, cancelled=1)) == [
        (1, 0, 1, 0.0, 0.0)
    ]
    assert apply_and_get_kpis(make_report(6, airline=None)) == [(1, 0, 1, 0.0, 0.0)]
    assert apply_and_get_kpis(make_report(1, minute=2, arrival_delay=9)) == [
        (1, 0, 0, 9.0, 100.0)
    ]
    assert apply_and_get_kpis(make_report(9, minute=1, arrival_delay=99)) == [
        (1, 0, 0, 9.0, 100.0)
    ]
    assert collect_sorted_rows(
        lake.read(corrected_kpis.LATEST_REPORTS).select("record_id")
    ) == [(1,)]


def test_file_listing_and_partition_registration_costs_are_constant_per_batch(
    spark, lake, monkeypatch
):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    statements = []
    costs = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for month in range(2, 7):
        statements.clear()
        files_before = files_discovered.getCount()
        batch = [make_report(month, minute=month), make_report(-month, month=month)]
        corrected_kpis.apply_batch(
            lake, spark.createDataFrame(make_arrow_table(REPORTS, batch))
        )
        costs.append(
            (
                files_discovered.getCount() - files_before,
                *map("".join(statements).count, ("PARTITION (", "REPAIR")),
            )
        )
    assert costs[1:] == [(costs[1][0], 4, 0)] * 4
    assert spark.table(lake.identifier(corrected_kpis.CORRECTED_KPIS)).count() == 6


def test_deduplicates_within_each_partition_across_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    digests_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "binary(string(if(id % 3 = 0, 0, id))) AS digest"
    )
    assert reports._deduplicate_within_partition(digests_df).count() == 2000 + 2


def test_running_query_replaces_worst_arrivals_on_larger_delay(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = reports.track_worst_arrivals(
        lake, read_reports(spark, str(landing_dir)), every="100 milliseconds"
    )

    def process_and_get_worst_ids(record_id, delay):
        pq.write_table(
            make_arrow_table(REPORTS, [make_report(record_id, arrival_delay=delay)]),
            tmp_path / "next",
        )
        (tmp_path / "next").rename(landing_dir / f"{record_id}.parquet")
        # Wait twice: the first call can return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return [
            row[0] for row in collect_sorted_rows(lake.read(reports.WORST_ARRIVALS))
        ]

    try:
        assert [
            process_and_get_worst_ids(1, 30),
            process_and_get_worst_ids(2, 30),
            process_and_get_worst_ids(3, 31),
        ] == [[1], [1, 2], [3]]
    finally:
        query.stop()


def test_ingests_each_file_once_and_fails_on_invalid_header(lake, tmp_path):
    landing_dir = tmp_path / "landing"

    def write_and_run(files):
        ingest.ingest_landing_folder(
            lake, write_files(landing_dir, files)
        ).awaitTermination()

    def get_ingested_rows():
        return collect_sorted_rows(
            lake.read(ingest.LANDED_FLIGHTS).select(
                "file_name", "flight_number", "airline"
            )
        )

    write_and_run(
        {
            "a[1].csv": "airline,flight_number,origin_airport,destination_airport\nAA,1,LAX,SFO\nAA,1,LAX,SFO"
        }
    )
    delete_last_commit(lake, ingest.LANDED_FLIGHTS)
    write_and_run(
        {
            "b 2.csv": "New,Origin_Airport,Destination_Airport,Flight_Number,Airline\nx,LAX,SFO,2.0,BB"
        }
    )
    write_and_run(
        {
            "empty.csv": "",
            "header.csv": "airline,flight_number,origin_airport,destination_airport",
        }
    )
    expected = [("a[1].csv", 1, "AA"), ("a[1].csv", 1, "AA"), ("b 2.csv", 2, "BB")]
    assert get_ingested_rows() == expected

    with pytest.raises(
        StreamingQueryException, match="c.csv lacks the required columns flight_number"
    ):
        write_and_run(
            {"c.csv": "airline,origin_airport,destination_airport\nAA,LAX,SFO"}
        )
    assert get_ingested_rows() == expected

    write_and_run(
        {
            "c.csv": "airline,origin_airport,destination_airport,flight_number\nAA,LAX,SFO,3"
        }
    )
    assert get_ingested_rows() == [*expected, ("c.csv", 3, "AA")]
