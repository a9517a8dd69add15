"""Outlier-robust estimators: Huber regression and sigma clipping.

Both are iterative. Trips are aggregated once into distinct values with counts, and each iteration reads only those.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from cabstand.functions.numbers import is_finite
from cabstand.operators.filters import DEFAULT_FILTER, TripFilter, scatter_trips
from cabstand.operators.quantiles import count_values
from cabstand.schema import MEASURES
from cabstand.workspace import materialize, create_small_dataframe

# Weight of the outliers in the Hessian. 1 gives iteratively reweighted least squares, which always reduces the loss;
# 0 gives Newton's method, which reaches the optimum once it is close.
_DAMPING_FACTORS = (1.0, 0.25, 0.03, 1e-3, 1e-5, 0.0)
_MAX_STEPS = 200
_SCALE_STEP_BITS = 500


def robust_fare_line(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER, delta: float = 2.0
) -> DataFrame:
    """Fit the base fare and per-mile rate by minimising Huber loss: quadratic up to `delta` dollars, linear beyond.

    Returns one row. The coefficients and mean loss are null if there are fewer than two distinct distances.
    """
    schema = "trip_count bigint, base_fare double, per_mile double, mean_loss double"
    points = materialize(
        scatter_trips(trips, trip_filter)
        .groupBy("trip_distance", "fare_amount")
        .count()
    )
    distance = col("trip_distance")
    frequency = col("count")
    trip_count, has_distinct_distances, mean_distance, mean_fare = points.agg(
        F.sum(frequency),
        F.min(distance) < F.max(distance),
        F.sum(distance * frequency) / F.sum(frequency),
        F.sum(col("fare_amount") * frequency) / F.sum(frequency),
    ).first()
    if not has_distinct_distances:
        return create_small_dataframe(
            trips.sparkSession, [(trip_count or 0, None, None, None)], schema
        )

    centred_df = points.withColumn("x", distance - mean_distance)
    best = _select_best_line(centred_df, [(mean_fare, 0.0)], delta)
    for _ in range(_MAX_STEPS):
        previous = best
        best = min(
            best,
            _select_best_line(centred_df, _next_candidate_lines(best), delta),
            key=lambda fit: fit.loss,
        )
        if previous.loss - best.loss <= 1e-12 * previous.loss:
            row = (
                trip_count,
                best.level - best.slope * mean_distance,
                best.slope,
                best.loss / trip_count,
            )
            return create_small_dataframe(trips.sparkSession, [row], schema)
    raise ArithmeticError(f"the fare line did not settle in {_MAX_STEPS} steps")


def _select_best_line(
    points: DataFrame, lines: list[tuple[float, float]], delta: float
) -> Row:
    """Score candidate lines in one pass and return the best with its loss, negative gradient and Hessian terms."""
    candidates = inline(
        array(
            *(
                struct(lit(a).alias("level"), lit(b).alias("slope"))
                for a, b in set(lines)
            )
        )
    )
    x, frequency = col("x"), col("count")
    residual = col("fare_amount") - col("level") - col("slope") * x
    is_inlier = F.abs(residual) <= delta
    weight = frequency * delta / F.greatest(F.abs(residual), lit(delta))

    def sum_moments(weights: Column, num_moments: int) -> Column:
        return array(
            *(F.sum(weights * power) for power in (1.0, x, x * x)[:num_moments])
        )

    scores = (
        points.select("*", candidates)
        .groupBy("level", "slope")
        .agg(
            F.sum(
                frequency
                * when(is_inlier, residual * residual / 2).otherwise(
                    delta * (F.abs(residual) - delta / 2)
                )
            ).alias("loss"),
            sum_moments(weight * residual, 2).alias("downhill"),
            sum_moments(when(is_inlier, weight).otherwise(0.0), 3).alias("near"),
            sum_moments(when(is_inlier, 0.0).otherwise(weight), 3).alias("far"),
        )
    )
    return min(scores.collect(), key=lambda fit: fit.loss)


def _next_candidate_lines(fit: Row) -> list[tuple[float, float]]:
    candidates = []
    for damping in _DAMPING_FACTORS:
        sum_w, sum_wx, sum_wxx = np.array(fit.near) + damping * np.array(fit.far)
        step = np.linalg.lstsq(
            [[sum_w, sum_wx], [sum_wx, sum_wxx]], fit.downhill, rcond=None
        )[0]
        candidates.append((fit.level + float(step[0]), fit.slope + float(step[1])))
    return candidates


@dataclass
class _ClippingState:
    """Sigma-clipping state for one measure: the current bounds and the latest statistics of the values within them."""

    low: float = -math.inf
    high: float = math.inf
    rounds: int = 0
    all_values: int = 0
    kept: int = 0
    least: float | None = None
    greatest: float | None = None
    mean: float | None = None
    stddev: float | None = None
    unit: float = 1.0
    settled: bool = False

    def advance(self, stats: Row, num_sigmas: float, max_rounds: int) -> None:
        """Update the state from the statistics of the retained values, and tighten the bounds if outliers remain."""
        scale = _scale_factor(max(abs(stats.least), abs(stats.greatest)))
        if scale != self.unit:
            # The squares overflowed or underflowed; recompute at a scale that suits the retained values.
            self.unit, self.mean = scale, None
            return
        count_changed = stats.kept != self.kept
        self.kept, self.least, self.greatest = stats.kept, stats.least, stats.greatest
        self.all_values = max(self.all_values, self.kept)
        if self.least == self.greatest:
            self.mean, self.stddev, self.settled = self.least, 0.0, True
            return
        self.mean = min(
            max((self.mean or 0.0) + scale * stats.shift, self.least), self.greatest
        )
        self.stddev = scale * math.sqrt(
            max(stats.square - stats.shift * stats.shift, 0.0)
        )
        if count_changed and abs(scale * stats.shift) > 100 * self.stddev:
            # A mean shift this large causes catastrophic cancellation in the variance; recompute around the new mean.
            return
        threshold = num_sigmas * self.stddev * (1 + 1e-12)
        if (
            self.rounds < max_rounds
            and max(self.mean - self.least, self.greatest - self.mean) > threshold
        ):
            self.low, self.high = max(self.low, self.mean - threshold), min(
                self.high, self.mean + threshold
            )
            self.rounds += 1
        else:
            self.settled = True


def _scale_factor(magnitude: float) -> float:
    """Return a power-of-two scale for safely squaring values up to `magnitude`. It is 1 except at extreme sizes."""
    return 2.0 ** (
        _SCALE_STEP_BITS * round(math.frexp(magnitude)[1] / _SCALE_STEP_BITS)
    )


def clipped_measure_limits(
    trips: DataFrame, num_sigmas: float = 5.0, max_rounds: int = 50
) -> DataFrame:
    """Return each measure's range, mean and standard deviation after iterative sigma clipping at `num_sigmas`."""
    unpivoted_df = trips.unpivot([], MEASURES, "column_name", "value").where(
        is_finite(col("value"))
    )
    value_counts = materialize(count_values(unpivoted_df, ["column_name"], "value"))
    states = {name: _ClippingState() for name in MEASURES}
    unconverged = states
    while unconverged:
        stats_by_measure = _compute_clipped_stats(value_counts, unconverged)
        for name, stats in stats_by_measure.items():
            states[name].advance(stats, num_sigmas, max_rounds)
        unconverged = {
            name: states[name] for name in stats_by_measure if not states[name].settled
        }
    return create_small_dataframe(
        trips.sparkSession,
        [
            (
                name,
                s.rounds,
                s.kept,
                s.all_values - s.kept,
                s.least,
                s.greatest,
                s.mean,
                s.stddev,
            )
            for name, s in states.items()
        ],
        "column_name string, rounds int, kept_count bigint, dropped_count bigint, "
        "kept_min double, kept_max double, kept_mean double, kept_stddev double",
    )


def _compute_clipped_stats(
    value_counts: DataFrame, states: dict[str, _ClippingState]
) -> dict[str, Row]:
    """Aggregate each measure's in-bounds values, centred on the previous mean for numerical stability."""
    all_params = lit(
        [
            [state.low, state.high, state.mean or 0.0, state.unit]
            for state in states.values()
        ]
    )
    params = try_element_at(
        map_from_arrays(lit(list(states)), all_params), col("column_name")
    )
    value, frequency = col("value"), col("rows")
    deviation = value / params[3] - params[2] / params[3]
    stats = (
        value_counts.where(value.between(params[0], params[1]))
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("kept"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.sum(frequency * deviation) / F.sum(frequency)).alias("shift"),
            (F.sum(frequency * deviation * deviation) / F.sum(frequency)).alias(
                "square"
            ),
        )
    )
    return {row.column_name: row for row in stats.collect()}
