import numpy as np
import pytest

from airledger import schemas
from airledger.operators import network
from airledger.queries import network as queries
from tests.support import (
    connect_duckdb,
    make_flights_df,
    query_to_pandas,
    collect_sorted_rows,
    get_sample_data_dir,
    table,
)


def compute_exact_page_rank(adjacency):
    num_nodes = len(adjacency)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def test_hub_rank_matches_exact_page_rank(spark, data_dir):
    result = collect_sorted_rows(queries.airport_hub_rank(spark, data_dir))
    codes = sorted(query_to_pandas(data_dir, "FROM airports").iata_code)
    adjacency = np.zeros((len(codes), len(codes)))
    for origin, destination in (
        connect_duckdb(data_dir)
        .sql(
            "SELECT origin_airport, destination_airport FROM flights WHERE cancelled IS DISTINCT FROM 1"
        )
        .fetchall()
    ):
        if origin != destination and origin in codes and destination in codes:
            adjacency[codes.index(origin), codes.index(destination)] += 1
    assert [row[:2] for row in result] == list(zip(codes, adjacency.sum(axis=1)))
    assert [row[2] for row in result] == pytest.approx(
        compute_exact_page_rank(adjacency), rel=1e-7
    )


def test_hub_rank_is_uniform_without_flights(spark, airports):
    assert [
        row[1:]
        for row in collect_sorted_rows(
            network.compute_hub_rank(make_flights_df(spark), airports)
        )
    ] == [(0, pytest.approx(1 / 6))] * 6
    assert (
        network.compute_hub_rank(make_flights_df(spark, {}), airports.limit(0)).count()
        == 0
    )


def test_fewest_legs_finds_all_shortest_paths_in_long_directed_cycle(spark, airlines):
    codes = [f"P{number:02}" for number in range(14)]
    cycle_df = make_flights_df(
        spark,
        *(
            {"origin_airport": codes[i - 1], "destination_airport": codes[i]}
            for i in range(14)
        ),
    )
    result_df = network.compute_fewest_legs(
        cycle_df, airlines, table(spark, schemas.AIRPORTS, [(code,) for code in codes])
    )
    assert collect_sorted_rows(result_df) == [
        ("AA", codes[i], codes[j], (j - i) % 14)
        for i in range(14)
        for j in range(14)
        if i != j
    ]


@pytest.fixture(params=["sample", "awkward"])
def larger_data(request, awkward_data):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_data


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, larger_data):
    delays = query_to_pandas(
        larger_data,
        "SELECT origin_airport, month, arrival_delay FROM flights WHERE cancelled = 0",
    ).dropna()
    groups = {
        key: group.to_numpy()
        for key, group in delays.groupby(["origin_airport", "month"]).arrival_delay
    }
    result = collect_sorted_rows(queries.approx_delay_quantiles(spark, larger_data))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for origin, month, n, *estimates in result:
        values = groups[origin, month]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert np.sum(values < estimate) <= (quantile + 0.002) * n + 1
            assert np.sum(values <= estimate) >= (quantile - 0.002) * n - 1


def test_approx_distinct_aircraft_is_within_tolerance(spark, larger_data):
    exact_counts = (
        connect_duckdb(larger_data)
        .sql(
            """SELECT origin_airport, month, count(*), count(DISTINCT tail_number) FROM flights
           WHERE origin_airport IS NOT NULL AND month IS NOT NULL AND tail_number IS NOT NULL
           GROUP BY origin_airport, ROLLUP (month) ORDER BY 1, 2"""
        )
        .fetchall()
    )
    result = collect_sorted_rows(queries.approx_distinct_aircraft(spark, larger_data))
    assert result == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact_counts
    ]
