"""Check KPIs and analyses against hand-computed results for edge cases that a naive query would get wrong."""

import datetime
import re

import pytest

from airledger.operators import analysis, kpis
from airledger.sources.dataset import read_table
from tests.support import make_flights_df, get_physical_plan, collect_sorted_rows

_COLUMNS = (
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "departure_delay",
    "arrival_delay",
    "cancelled",
    "weather_delay",
    "airline_delay",
)
_EDGE_ROWS = {
    "fifteen minutes is on time": (1, "AA", 1, "LAX", 10, 15, 0, 5, 10),
    "zero is not delayed, and one cause is null": (
        1,
        "AA",
        2,
        "LAX",
        0,
        16,
        0,
        None,
        16,
    ),
    "a diverted flight stays in the divisor": (
        1,
        "AA",
        3,
        "LAX",
        20,
        None,
        0,
        None,
        None,
    ),
    "both delayed and cancelled": (1, "AA", 4, "LAX", 5, None, 1, None, None),
    "a group that is all cancelled": (2, "BB", 5, "SFO", None, None, 1, None, None),
    "an unknown flag counts as flown": (3, "CC", 6, "01234", -4, -8, None, None, None),
    "no flight number: summed but not counted": (
        3,
        None,
        None,
        "01234",
        6,
        2,
        0,
        None,
        None,
    ),
}


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        (
            kpis.DAILY,
            [
                (2015, 1, 1, 4, 3, 1, 10.0, 10.33),
                (2015, 1, 2, 1, 0, 1, 0.0, 0.0),
                (2015, 1, 3, 1, 1, 0, 2.0, -6.0),
            ],
        ),
        (
            kpis.MONTHLY,
            [
                (1, "AA", 4, 3, 1, 10.33, 33.33),
                (1, "BB", 1, 0, 1, 0.0, 0.0),
                (1, "CC", 1, 0, 0, -8.0, 100.0),
            ],
        ),
        (
            kpis.AIRPORT,
            [
                ("01234", 1, 1, 0, 2.0, 0.0),
                ("LAX", 4, 3, 1, 10.0, 16.13),
                ("SFO", 1, 0, 1, 0.0, 0.0),
            ],
        ),
    ],
    ids=["daily", "monthly", "airport"],
)
def test_kpi_edge_cases(spark, grain, expected):
    edge_cases_df = make_flights_df(
        spark, *(zip(_COLUMNS, values) for values in _EDGE_ROWS.values())
    )
    assert collect_sorted_rows(kpis.compute_kpis(edge_cases_df, grain)) == expected


def test_merged_partial_states_match_single_pass_aggregation(spark, awkward_data):
    flights_df = read_table(spark, awkward_data, "flights")
    states = [
        kpis.kpi_state(flights_df.filter(f"pmod(hash(*), 3) = {bucket}"))
        for bucket in range(3)
    ]
    merged_state = kpis.merge_states(kpis.merge_states(*states[:2]), states[2])
    for grain in kpis.GRAINS:
        assert collect_sorted_rows(
            kpis.compute_kpis_from_state(merged_state, grain)
        ) == collect_sorted_rows(kpis.compute_kpis(flights_df, grain))


def test_top_routes_break_ties_by_code_with_nulls_last(spark):
    df = make_flights_df(
        spark,
        {"origin_airport": None},
        {"origin_airport": "a"},
        {"origin_airport": "Z"},
        {},
        {},
    )
    assert [
        row.origin_airport for row in analysis.top_routes(df, count=3).collect()
    ] == ["LAX", "Z", "a"]


def test_airline_with_all_null_cancellations_ranks_first(spark):
    df = make_flights_df(
        spark,
        {"cancelled": 1},
        {},
        {"cancelled": None},
        {"airline": "BB", "cancelled": None},
    )
    assert analysis.top_cancelling_airlines(df).collect() == [
        ("BB", 1, None, None),
        ("AA", 3, 1, 33.33),
    ]


def test_worst_arrival_keeps_ties_and_airlines_with_all_null_delays(spark):
    delays = [
        ("AA", 9),
        ("AA", 9),
        ("AA", 2),
        ("AA", None),
        ("BB", None),
        ("BB", None),
        (None, -3),
        (None, -4),
    ]
    df = make_flights_df(
        spark,
        *({"airline": airline, "arrival_delay": delay} for airline, delay in delays),
    )
    worst_arrivals_df = analysis.worst_arrival_per_airline(df).select(
        "airline", "arrival_delay"
    )
    assert collect_sorted_rows(worst_arrivals_df) == [
        ("AA", 9),
        ("AA", 9),
        ("BB", None),
        ("BB", None),
        (None, -3),
    ]


def test_month_over_month_skips_gaps_and_handles_zero_flight_count(spark):
    df = make_flights_df(
        spark,
        {},
        {},
        {},
        {"month": 3},
        {"month": 4, "flight_number": None},
        {"month": 9},
    )
    assert analysis.month_over_month(kpis.compute_kpis(df, kpis.MONTHLY)).collect() == [
        (1, 3, None, None),
        (3, 1, -2, -66.67),
        (4, 0, -1, -100.0),
        (9, 1, 1, None),
    ]


def test_first_departures_filter_by_date_and_airport_and_sort_nulls_last(spark):
    matching_flight = {"month": 5, "origin_airport": "O'H"}
    df = make_flights_df(
        spark,
        matching_flight,
        matching_flight | {"scheduled_departure": 2359},
        {"scheduled_departure": 1},
        matching_flight,
    )
    departures_df = analysis.first_departures(
        df, datetime.date(2015, 5, 1), "O'H", count=2
    )
    assert collect_sorted_rows(
        departures_df.select("place", "scheduled_departure")
    ) == [(1, 2359), (2, None)]


def test_delay_chain_ends_at_on_time_arrival(spark):
    legs = [
        (600, 30, 99),
        (800, 25, 20),
        (800, 5, 10),
        (1000, 0, 15),
        (1200, 40, 7),
        (1400, None, 35),
        (1600, 9, 9),
    ]
    columns = ("scheduled_departure", "arrival_delay", "late_aircraft_delay")
    df = make_flights_df(
        spark, *({"tail_number": "N1", **dict(zip(columns, leg))} for leg in legs)
    )
    assert [
        row[4:] for row in collect_sorted_rows(analysis.late_aircraft_chains(df))
    ] == [(600, 30, 2, 35), (1200, 40, 1, 35)]


def test_duplicate_leg_reports_are_merged_across_partitions(spark):
    legs = [
        (600, 30, None),
        (800, 25, None),
        (800, None, 20),
        (800, -5, 10),
        (1000, 0, 15),
        (1200, 9, 9),
    ]
    columns = ("scheduled_departure", "arrival_delay", "late_aircraft_delay")
    df = make_flights_df(
        spark, *({"tail_number": "N1", **dict(zip(columns, leg))} for leg in legs * 3)
    ).repartition(7)
    assert [
        row[4:] for row in collect_sorted_rows(analysis.late_aircraft_chains(df))
    ] == [(600, 30, 2, 35)]


@pytest.mark.parametrize("count", [10**7, 10**8])
def test_delay_chains_limit_rows_per_shuffle_partition(spark, count):
    df = spark.range(count).selectExpr(
        "string(id div 5) AS tail_number",
        "2015 AS year",
        "1 AS month",
        "1 AS day",
        "id % 5 AS scheduled_departure",
        "0 AS cancelled",
        "id % 7 AS arrival_delay",
        "id % 3 AS late_aircraft_delay",
    )
    plan = get_physical_plan(analysis.late_aircraft_chains(df))
    partition_counts = [
        int(number)
        for number in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]
    assert partition_counts and count / min(partition_counts) <= 500_000


def make_on_time_flights(count):
    return [
        {"tail_number": f"P{number}", "scheduled_departure": 600}
        for number in range(count)
    ]


def test_delay_chains_shuffle_flights_once(spark):
    plan = get_physical_plan(
        analysis.late_aircraft_chains(
            make_flights_df(spark, *make_on_time_flights(5000))
        )
    )
    assert plan.count("Exchange") == 1


def test_skewed_placeholder_tail_number_is_preaggregated_before_repartition(spark):
    delayed_flight = {
        "tail_number": "UNKNOWN",
        "arrival_delay": 30,
        "late_aircraft_delay": 20,
    }
    skewed_flights = [
        delayed_flight | {"scheduled_departure": departure}
        for departure in (600, 800, 1000)
    ] * 400
    chains_df = analysis.late_aircraft_chains(
        make_flights_df(spark, *skewed_flights, *make_on_time_flights(5000))
    )
    assert re.search(
        r"REPARTITION_BY_NUM.*Exchange[^\n]*\n[^\n]*partial_max",
        get_physical_plan(chains_df),
        re.DOTALL,
    )
    assert collect_sorted_rows(chains_df) == [("UNKNOWN", 2015, 1, 1, 600, 30, 2, 40)]


@pytest.mark.parametrize("others", [0, 5000], ids=["crowded", "one among many"])
def test_delay_chains_skip_incomplete_reports_and_end_at_early_or_null_arrivals(
    spark, others
):
    legs = [
        (600, 30, -1),
        (600, -4, None),
        (700, None, 20),
        (700, 25, -3),
        (800, -5, 15),
        (900, 40, 7),
        (1000, None, None),
        (1100, 8, 9),
        (1200, 0, 6),
        (1300, 5, 5),
        (1400, 5, -2),
    ]
    columns = ("scheduled_departure", "arrival_delay", "late_aircraft_delay")
    leg_reports = [
        {"tail_number": tail_number, **dict(zip(columns, leg))}
        for tail_number in ("", None)
        for leg in legs * 2
    ]
    exclusion_cases = (
        {"cancelled": 1},
        {"cancelled": None},
        {"day": None},
        {"scheduled_departure": None},
    )
    excluded_reports = [
        {"tail_number": "", "scheduled_departure": 650} | overrides
        for overrides in exclusion_cases
    ]
    df = make_flights_df(
        spark, *leg_reports, *excluded_reports, *make_on_time_flights(others)
    )
    assert collect_sorted_rows(analysis.late_aircraft_chains(df)) == [
        ("", 2015, 1, 1, 600, 30, 2, 35),
        ("", 2015, 1, 1, 1100, 8, 1, 6),
    ]
    assert (
        collect_sorted_rows(
            analysis.late_aircraft_chains(make_flights_df(spark, *excluded_reports))
        )
        == []
    )


def test_worst_arrivals_sort_by_delay_descending_with_nulls_first(spark):
    delays = {"AA": 5, "BB": None, "CC": 700, "DD": -3}
    df = make_flights_df(
        spark,
        *(
            {"airline": airline, "arrival_delay": delay}
            for airline, delay in delays.items()
        ),
    )
    assert [
        row.airline for row in analysis.worst_arrival_per_airline(df).collect()
    ] == ["BB", "CC", "AA", "DD"]
