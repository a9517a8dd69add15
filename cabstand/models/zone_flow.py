"""Estimate the stationary distribution of cabs across zones using PageRank on observed trips."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from cabstand.workspace import materialize

# Each zone's unnormalised rank at the start of a pass and after each power iteration in it.
_HISTORY_COLUMNS = [f"cabs{step}" for step in range(7)]
_MAX_PASSES = 250


def zone_flow_rank(
    raw: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank over the trips between known zones.

    At each step a cab follows one of its zone's outbound trips with probability `damping`. Otherwise, and always if
    there are none, it moves to a random zone. Trips are aggregated by route once, and iteration runs on those counts
    until the L1 change in the shares is below `tolerance`.
    """
    routes = materialize(_transition_probabilities(raw, zones, damping))
    outbound = routes.groupBy("zone_id").agg(F.sum("trips").alias("trips_out"))
    inbound = routes.groupBy(col("destination").alias("zone_id")).agg(
        F.sum("trips").alias("trips_in")
    )

    ranks = zones.select("zone_id", lit(1 / (1 - damping)).alias(_HISTORY_COLUMNS[0]))
    deltas = [
        col(current) - col(previous) for previous, current in pairwise(_HISTORY_COLUMNS)
    ]
    delta_products = array(
        *(array(*(F.sum(delta * other) for other in deltas)) for delta in deltas)
    )
    for _ in range(_MAX_PASSES):
        history = materialize(_run_power_iterations(ranks, routes))
        total_rank, l1_change, gram = history.agg(
            F.sum(_HISTORY_COLUMNS[-1]), F.sum(F.abs(deltas[-1])), delta_products
        ).first()
        if total_rank is None or l1_change < tolerance * total_rank:
            shares = history.select(
                "zone_id",
                (col(_HISTORY_COLUMNS[-1]) / total_rank).alias("long_run_share"),
            )
            return outbound.join(inbound, "zone_id").join(shares, "zone_id")
        extrapolated = sum(
            col(name) * weight
            for name, weight in zip(_HISTORY_COLUMNS[1:], _extrapolation_weights(gram))
        )
        ranks = history.select("zone_id", extrapolated.alias(_HISTORY_COLUMNS[0]))
    raise ArithmeticError(f"the shares did not settle in {_MAX_PASSES} passes")


def _transition_probabilities(
    raw: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Compute each route's damped transition probability. Every zone gets a self-loop, with zero trips if needed."""
    zone_ids = zones.select("zone_id")
    route_counts = (
        raw.select("pickup_zone_id", "dropoff_zone_id", lit(1))
        .union(zone_ids.select("zone_id", "zone_id", lit(0)))
        .toDF("zone_id", "destination", "trips")
        .groupBy("zone_id", "destination")
        .agg(F.sum("trips").alias("trips"))
        .join(zone_ids.toDF("destination"), "destination", "left_semi")
        .join(zone_ids, "zone_id", "left_semi")
    )
    trips_out = F.sum("trips").over(Window.partitionBy("zone_id"))
    return route_counts.withColumn(
        "chance", damping * col("trips") / greatest(trips_out, lit(1))
    )


def _run_power_iterations(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Append one rank column per power iteration. Self-loops carry the earlier columns through each aggregation.

    Teleportation is modelled by dropping the teleported rank and adding 1 to every zone. This converges to the same
    shares and avoids a global sum between iterations.
    """
    is_self_loop = col("zone_id") == col("destination")
    for previous, current in pairwise(_HISTORY_COLUMNS):
        earlier_ranks = (
            F.max(when(is_self_loop, col(name))).alias(name)
            for name in history.columns[1:]
        )
        inbound = routes.join(history.hint("shuffle_hash"), "zone_id").groupBy(
            col("destination").alias("zone_id")
        )
        history = inbound.agg(
            *earlier_ranks, (F.sum(col(previous) * col("chance")) + 1).alias(current)
        )
    return history


def _extrapolation_weights(gram: list[list[float]]) -> list[float]:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimise the norm of a pass's combined deltas."""
    norms = np.sqrt(np.diag(gram))
    similarity = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(similarity, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
