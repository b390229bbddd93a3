"""Tests for incremental loads: idempotency, out-of-order batches and recovery from partial failures."""

import pytest

from airledger import schemas
from airledger.errors import MissingSourceError, ValidationError
from airledger.operators import kpis
from airledger.plans import (
    batches,
    bronze,
    corrections,
    kpi_updates,
    quarantine,
    silver,
)
from airledger.sources import files
from airledger.sources.dataset import read_table
from airledger.sources.lake import Lake
from tests.support import (
    get_data_file_mtimes,
    make_flights_df,
    make_report,
    collect_sorted_rows,
    table,
)


def reports(spark, *rows):
    return table(spark, schemas.REPORTS, rows)


def test_batch_append_is_idempotent_and_preserves_existing_files(spark, lake):
    batches.run_initial_load(lake, make_flights_df(spark, {}, {}))
    initial_mtimes = get_data_file_mtimes(lake.path(bronze.FLIGHTS))
    incoming_df = reports(
        spark,
        make_report(1, batch_no=2),
        make_report(2, batch_no=2),
        make_report(3, batch_no=1),
    )
    assert batches.append_batches(lake, incoming_df) == [
        batches.BatchReport(1, 1, 3),
        batches.BatchReport(2, 2, 5),
    ]
    mtimes_after_append = get_data_file_mtimes(lake.path(bronze.FLIGHTS))
    assert initial_mtimes.items() < mtimes_after_append.items()

    assert [
        batch_report.rows_added
        for batch_report in batches.append_batches(lake, incoming_df)
    ] == [0, 0]
    assert get_data_file_mtimes(lake.path(bronze.FLIGHTS)) == mtimes_after_append
    assert silver.run_silver(lake).rows_read == 5

    batches.run_initial_load(lake, make_flights_df(spark, {}))
    assert spark.table(lake.identifier(bronze.FLIGHTS)).count() == 1


def test_retry_completes_partially_loaded_batch(spark, lake, monkeypatch):
    def append_one_record_and_fail(target, df):
        Lake.append(lake, target, df.filter("record_id = 2"))
        raise InterruptedError

    batches.run_initial_load(lake, make_flights_df(spark, {}))
    incoming_df = reports(spark, make_report(1), make_report(2), make_report(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "append", append_one_record_and_fail)
        batches.append_batches(lake, incoming_df)
    assert batches.append_batches(lake, incoming_df) == [batches.BatchReport(1, 2, 4)]
    revised_batch_df = reports(spark, make_report(1), make_report(2), make_report(4))
    assert batches.append_batches(lake, revised_batch_df) == [
        batches.BatchReport(1, 1, 5)
    ]
    assert collect_sorted_rows(
        lake.read(batches.BATCHED_FLIGHTS).select("record_id")
    ) == [(1,), (2,), (3,), (4,), (None,)]


def test_new_and_replayed_batches_do_not_read_target_table(spark, lake, monkeypatch):
    batches.run_initial_load(lake, make_flights_df(spark, {}))
    monkeypatch.setattr(lake, "read", lambda _table: pytest.fail("the table was read"))
    batches.append_batches(lake, reports(spark, make_report(1)))
    batch_reports = batches.append_batches(
        lake, reports(spark, make_report(1), make_report(2, batch_no=2))
    )
    assert batch_reports == [batches.BatchReport(1, 0, 2), batches.BatchReport(2, 1, 3)]


def test_orphaned_task_output_from_killed_append_is_not_committed(spark, lake):
    batches.run_initial_load(lake, make_flights_df(spark, {}))
    orphaned_task_dir = (
        f"{lake.path(bronze.FLIGHTS)}/_temporary/0/task_20150102_0001_m_000000"
    )
    reports(spark, make_report(1)).write.parquet(orphaned_task_dir)
    batches.append_batches(lake, reports(spark, make_report(1)))
    assert collect_sorted_rows(
        lake.read(batches.BATCHED_FLIGHTS).select("record_id")
    ) == [(1,), (None,)]


def test_invalid_batch_is_rejected(spark, lake):
    batches.run_initial_load(lake, make_flights_df(spark, {}))
    invalid_batches = {
        "no rows": reports(spark),
        "origin_airport": reports(spark, make_report(1)).drop("origin_airport"),
        "lack a batch_no or record_id": reports(
            spark, make_report(1), make_report(None)
        ),
    }
    for message, batch_df in invalid_batches.items():
        with pytest.raises(ValidationError, match=message):
            batches.append_batches(lake, batch_df)
    assert lake.read(bronze.FLIGHTS).count() == 1


def test_refresh_rewrites_only_affected_month_partitions(spark, lake):
    existing_df = make_flights_df(
        spark, {"month": 1}, {"month": 2}, {"month": 2, "year": 2014}
    )
    lake.replace(silver.DAILY, kpis.compute_kpis(existing_df, kpis.DAILY))
    january_mtimes = get_data_file_mtimes(f"{lake.path(silver.DAILY)}/month=1")
    incoming_df = reports(
        spark,
        make_report(1, month=2),
        make_report(2, month=7),
        make_report(3, month=1, day=None),
    )
    for _ in range(2):
        assert kpi_updates.refresh_daily(lake, existing_df, incoming_df) == [2, 7]
        catalog_df = spark.table(lake.identifier(silver.DAILY)).select(
            "year", "month", "total_flights"
        )
        assert collect_sorted_rows(catalog_df) == [
            (2014, 2, 1),
            (2015, 1, 1),
            (2015, 2, 2),
            (2015, 7, 1),
        ]
    assert (
        january_mtimes
        and get_data_file_mtimes(f"{lake.path(silver.DAILY)}/month=1") == january_mtimes
    )


def test_resubmitted_batch_replaces_only_its_own_state(spark, lake):
    with pytest.raises(MissingSourceError):
        kpi_updates.merge_batches(lake, reports(spark, make_report(1)))
    kpi_updates.initialize_state(lake, make_flights_df(spark, {"arrival_delay": 30}))
    kpi_updates.store_batch_states(
        lake,
        reports(spark, make_report(1, arrival_delay=999), make_report(2, batch_no=2)),
    )
    kpi_updates.merge_batches(lake, reports(spark, make_report(1, arrival_delay=3)))
    assert collect_sorted_rows(lake.read(silver.MONTHLY)) == [
        (1, "AA", 3, 0, 0, 11.0, 33.33)
    ]


_INITIAL_LOAD = ({}, {}, {"flight_number": 2}, {"flight_number": None}, {"month": 6})
_CORRECTIONS = (
    make_report(1, minute=9, arrival_delay=1),
    make_report(5, minute=9, arrival_delay=2),
    make_report(9, minute=1, arrival_delay=3),
    make_report(2, minute=1, flight_number=3, arrival_delay=4),
    make_report(3, minute=2, flight_number=3),
    make_report(4, flight_number=None, arrival_delay=5),
)
_EXPECTED_CORRECTED_ROWS = [
    (1, 1, 2.0, "updated"),
    (1, 2, None, "kept"),
    (1, 3, None, "inserted"),
    (1, None, None, "kept"),
    (6, 1, None, "kept"),
]


def read_current_flights(lake):
    return collect_sorted_rows(
        lake.read(corrections.CURRENT_FLIGHTS).select(
            "month", "flight_number", "arrival_delay", "action"
        )
    )


def test_upsert_result_is_independent_of_order_and_batching(spark, lake):
    corrections.initialize_target(lake, make_flights_df(spark, *_INITIAL_LOAD))
    june_mtimes = get_data_file_mtimes(
        f"{lake.path(corrections.CURRENT_FLIGHTS)}/year=2015/month=6"
    )
    for batch_indices in ([1, 3, 5], [4, 2], [0, 3, 5]):
        corrections.upsert_reports(
            lake, reports(spark, *(_CORRECTIONS[index] for index in batch_indices))
        )
    assert read_current_flights(lake) == _EXPECTED_CORRECTED_ROWS
    assert collect_sorted_rows(
        lake.read(corrections.UNKEYED_REPORTS).select("record_id")
    ) == [(4,)]
    assert (
        june_mtimes
        and get_data_file_mtimes(
            f"{lake.path(corrections.CURRENT_FLIGHTS)}/year=2015/month=6"
        )
        == june_mtimes
    )


def test_upsert_recovers_from_interrupted_file_swap_without_data_loss(
    spark, lake, monkeypatch
):
    def move_and_fail(*args):
        original_move(*args)
        raise InterruptedError

    original_move = files.move
    corrections.initialize_target(lake, make_flights_df(spark, *_INITIAL_LOAD))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_and_fail)
        corrections.upsert_reports(lake, reports(spark, *_CORRECTIONS))
    assert len(read_current_flights(lake)) == 1

    corrections.upsert_reports(lake, reports(spark, *_CORRECTIONS))
    assert read_current_flights(lake) == _EXPECTED_CORRECTED_ROWS


def test_read_for_update_recovers_rewrite_interrupted_after_truncation(
    spark, lake, airlines, monkeypatch
):
    def truncate_and_fail(target, df, mode):
        Lake._overwrite(lake, target, df.limit(0), mode)
        raise InterruptedError

    lake.replace(bronze.AIRLINES, airlines)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "_overwrite", truncate_and_fail)
        lake.rewrite(
            bronze.AIRLINES, lake.read(bronze.AIRLINES).filter("iata_code <> 'AA'")
        )
    assert (
        lake.read(bronze.AIRLINES).count(),
        lake.read_for_update(bronze.AIRLINES).count(),
    ) == (0, 3)


def test_quarantine_detects_join_fanout_from_duplicate_lookup_keys(
    spark, lake, airlines, airports
):
    tables = {
        bronze.FLIGHTS: make_flights_df(spark, {}),
        bronze.AIRLINES: airlines,
        bronze.AIRPORTS: airports.union(airports),
    }
    lake.replace_all(tables)
    with pytest.raises(ValidationError, match="1 flights became 4"):
        quarantine.run_quarantine(lake)
