"""Graph algorithms on the route network. Flights are aggregated to routes once, before iterating."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from airledger.errors import ConvergenceError
from airledger.functions.flights import FLOWN
from airledger.functions.sql import double_literal, aliased_columns
from airledger.operators.combining import broadcast_if_small, union_all
from airledger.runtime import checkpoint, get_cpu_parallelism
from airledger.schemas import ROUTE_COLUMNS

_STEPS_PER_CHECKPOINT = 4
_RANK_STEPS_PER_CYCLE = 3 * _STEPS_PER_CHECKPOINT
_MAX_RANK_CYCLES = 100


def _filter_known_codes(
    routes: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    for column, lookup in lookups.items():
        routes = routes.join(
            lookup.selectExpr(f"iata_code AS {column}"), column, "semi"
        )
    return routes


def _filter_flown_legs(flights: DataFrame) -> DataFrame:
    return flights.filter(f"{FLOWN} AND origin_airport <> destination_airport")


def _iterate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one cycle of power iteration, returning each airport's successive scores as ``s0``, ``s1``, etc.

    Every step shifts those columns by one, so all steps have the same plan and reuse the generated code.
    """
    score_columns = [f"s{step}" for step in range(_RANK_STEPS_PER_CYCLE + 1)]
    shift_exprs = {
        prev_col: f"max(if(weight = 0, {next_col}, NULL))"
        for prev_col, next_col in pairwise(score_columns)
    }
    agg_exprs = aliased_columns(
        shift_exprs | {score_columns[-1]: f"1 + sum({score_columns[-1]} * weight)"}
    )
    join_condition = expr("iata_code = origin_airport")
    group_key = expr("destination_airport AS iata_code")
    history = scores.selectExpr(
        "iata_code", *(f"score AS {column}" for column in score_columns)
    )
    for step in range(1, len(score_columns)):
        history = history.join(edges, join_condition).groupBy(group_key).agg(*agg_exprs)
        if step % _STEPS_PER_CHECKPOINT == 0:
            history = checkpoint(history)
    return history


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float]:
    """Return the linear combination of iterates that minimizes the residual, and its relative residual norm.

    Uses reduced rank extrapolation. Plain power iteration oscillates on hub-and-spoke networks
    and would need four times as many steps.
    """
    score_columns = history.columns[1:]
    scale = f"sqrt(greatest({score_columns[-1]}, 1))"
    deltas = ", ".join(
        f"({next_col} - {prev_col}) / {scale}"
        for prev_col, next_col in pairwise(score_columns)
    )
    inner_products = (
        history.selectExpr(f"array({deltas}) AS moves")
        .selectExpr("posexplode(moves) AS (step, move)", "moves")
        .groupBy("step")
        .agg(
            *aliased_columns(
                {
                    f"with_{k}": f"avg(move * moves[{k}])"
                    for k in range(len(score_columns) - 1)
                }
            )
        )
    )
    gram = np.array([row[1:] for row in sorted(inner_products.collect())])
    if not gram.size or not gram.diagonal().all():
        return history.selectExpr("iata_code", f"{score_columns[-1]} AS score"), 0.0
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(len(gram))
    )
    terms = zip(weights / weights.sum(), score_columns[1:], strict=True)
    score_expr = " + ".join(
        f"{double_literal(weight)} * {column}" for weight, column in terms
    )
    return (
        history.selectExpr("iata_code", f"{score_expr} AS score"),
        abs(weights.sum()) ** -0.5,
    )


def compute_hub_rank(
    flights: DataFrame,
    airports: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the departure count and flight-weighted PageRank of every airport in ``airports``.

    Teleportation and dangling nodes contribute equally to all airports, so scores are proportional to the
    solution of ``score = 1 + damped inflow``. This is iterated with one shuffle per step, then normalized.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    routes = _filter_known_codes(
        _filter_flown_legs(flights).groupBy(*ROUTE_COLUMNS).count(),
        dict.fromkeys(ROUTE_COLUMNS, airports),
    )
    # Zero-weight self-loops preserve each airport's score history between steps.
    self_loops = airports.selectExpr(
        *(f"iata_code AS {column}" for column in ROUTE_COLUMNS), "0L AS count"
    )
    edges = checkpoint(
        routes.unionByName(self_loops)
        .selectExpr("*", "sum(count) OVER (PARTITION BY origin_airport) AS departures")
        .selectExpr(
            *ROUTE_COLUMNS,
            "departures",
            f"if(count = 0, 0, {double_literal(damping)} * count / departures) AS weight",
        )
    )
    edge_weights = broadcast_if_small(edges.drop("departures"))
    scores = airports.selectExpr("iata_code", "1D AS score")
    for _ in range(_MAX_RANK_CYCLES):
        scores, residual = _extrapolate(_iterate_scores(scores, edge_weights))
        if residual < tolerance:
            departures = edges.filter("weight = 0").selectExpr(
                "origin_airport AS iata_code", "departures"
            )
            total = scores.agg(F.sum("score")).scalar()
            return departures.join(scores, "iata_code").withColumn(
                "score", col("score") / total
            )
    raise ConvergenceError(
        f"the scores still move by {residual:.1e} after {_MAX_RANK_CYCLES} cycles"
    )


def _expand_frontier(searches: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Append the next BFS frontier, the unvisited airports one leg further, to each search's ``rings``."""
    agg_exprs = {
        "rings": "flatten(collect_list(rings))",
        "reached": "flatten(collect_list(next_stops))",
    }
    return (
        searches.selectExpr(
            "*", "posexplode_outer(element_at(rings, -1)) AS (position, stop)"
        )
        .selectExpr(
            "airline",
            "origin_airport",
            "stop",
            "if(position > 0, NULL, rings) AS rings",
        )
        .join(adjacency, ["airline", "stop"], "left")
        .groupBy("airline", "origin_airport")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "airline",
            "origin_airport",
            "array_append(rings, array_except(reached, flatten(rings))) AS rings",
        )
    )


def compute_fewest_legs(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute shortest path lengths, in legs, between all reachable airport pairs in each airline's network.

    Each (airline, origin) row holds the state of one breadth-first search: ``rings`` lists the airports
    at 0, 1, 2, ... legs, so it contains each known airport at most once. Rows stay in their partitions
    between steps, and a search ends when its frontier is empty.
    """
    routes = _filter_flown_legs(flights).select("airline", *ROUTE_COLUMNS).distinct()
    adjacency = checkpoint(
        _filter_known_codes(
            routes, {"airline": airlines, **dict.fromkeys(ROUTE_COLUMNS, airports)}
        )
        .groupBy("airline", col("origin_airport").alias("stop"))
        .agg(collect_list("destination_airport").alias("next_stops"))
    )
    adjacency_lookup = broadcast_if_small(adjacency)
    finished = []
    searches = adjacency.selectExpr(
        "airline", "stop AS origin_airport", "array(array(stop)) AS rings"
    )
    while not finished or not searches.isEmpty():
        searches = searches.repartition(
            get_cpu_parallelism(flights.sparkSession), "airline", "origin_airport"
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            searches = _expand_frontier(searches, adjacency_lookup)
        searches = checkpoint(searches)
        finished.append(searches.filter("size(element_at(rings, -1)) = 0"))
        searches = searches.filter("size(element_at(rings, -1)) > 0")
    return (
        union_all(finished)
        .selectExpr("airline", "origin_airport", "posexplode(rings) AS (legs, ring)")
        .filter("legs > 0")
        .selectExpr(
            "airline", "origin_airport", "explode(ring) AS destination_airport", "legs"
        )
    )
