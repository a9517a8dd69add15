"""Compute an anomaly score for each trip from its pickup time, duration, distance, fare and total.

Each value is compared with a prediction from the others: distance from the hour, duration from distance, fare from
distance and duration, and total from fare. A long, slow, expensive trip therefore scores low, while a short trip at
the same price scores high. A fare that matches a detected tariff, such as a flat airport fare, has a residual of
zero. A fifth signal flags dates with almost no trips, which indicate an incorrect meter clock.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log1p,
    log2,
    nanvl,
    percentile,
    rint,
    signum,
    sqrt,
    struct,
    when,
)

from cabstand.functions.clock import pickup_date, pickup_hour, trip_minutes
from cabstand.functions.numbers import (
    constant,
    finite_or_null,
    positive_up_to,
    zero_if_null,
)
from cabstand.models.regression import LinearModel, fit_lines
from cabstand.models.tariffs import Tariff, find_tariffs
from cabstand.operators.filters import MAX_DISTANCE, MAX_FARE, MAX_MINUTES
from cabstand.operators.quantiles import count_values, quantile, rank_values
from cabstand.operators.skew import Lookup
from cabstand.schema import MEASURES
from cabstand.workspace import materialize, staged

# The source column and maximum valid value for each signal.
_SIGNALS = {
    "distance": ("trip_distance", MAX_DISTANCE),
    "duration": ("minutes", MAX_MINUTES),
    "fare": ("fare_amount", MAX_FARE),
    "total": ("total_amount", 2 * MAX_FARE),
}
_HOURS = 24

# Each side of a signal is scaled so that 5% of valid trips lie beyond 1.645, as in a normal distribution. Rarer errors
# cannot mask themselves by inflating the scale. A value within 15% of its expected value is never in a tail.
_TAIL, _TAIL_SCORE = 0.05, 1.645
_MIN_TAIL_WIDTH = 0.15
_PRIOR_TRIPS = 500

# Tolls and surcharges do not scale with the fare, so totals below this many dollars are compared by difference.
_SMALL_TOTAL = 25.0


def trip_anomaly_scores(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one row per trip with `anomaly_score`, `is_flagged`, the most likely `reason`, and the five signals.

    Each signal is comparable to a signed z-score and is null if a required input is missing.
    The score is the L2 norm of the signals. Expected values are fitted only on trips with values in the valid ranges.
    """
    features_df = trips.select(
        "id",
        pickup_date().alias("trip_date"),
        pickup_hour().alias("hour"),
        trip_minutes().alias("minutes"),
        *(_sanitize_non_finite(col(name)).alias(name) for name in MEASURES),
    ).withColumns(
        {
            "distance_size": _log_scale(col("trip_distance"), 0.05),
            "duration_size": _log_scale(col("minutes"), 0.1),
        }
    )
    range_checks = (
        positive_up_to(col(column), cap) for column, cap in _SIGNALS.values()
    )
    with staged(features_df.drop("id")) as staged_df:
        valid_df = staged_df.where(reduce(operator.and_, range_checks))
        residuals = _fit_residuals(valid_df, find_tariffs(valid_df))
        signals = _standardise_residuals(valid_df.withColumns(residuals))
        date_lookup = Lookup.of(_date_signals(staged_df))
    joined_df = date_lookup.attach(
        features_df, ["trip_date"], spread_by="id", how="left"
    )

    signal_names = [*signals, "date"]
    score = sqrt(sum(zero_if_null(col(name) * col(name)) for name in signal_names))
    return (
        joined_df.withColumns(residuals)
        .withColumns(signals)
        .select(
            "id",
            score.alias("anomaly_score"),
            (score > threshold).alias("is_flagged"),
            _anomaly_reason().alias("reason"),
            *(col(name).alias(f"{name}_signal") for name in signal_names),
        )
    )


def _fit_residuals(valid_df: DataFrame, tariffs: list[Tariff]) -> dict[str, Column]:
    """Fit the regression models and return a log-scale residual expression for each signal."""
    models = [
        LinearModel("duration_size", ("distance_size",)),
        LinearModel("fare_amount", ("trip_distance", "minutes")),
        LinearModel("total_amount", ("fare_amount",)),
    ]
    duration_model, fare_model, total_model = fit_lines(
        valid_df, fit_lines(valid_df, models)
    )
    matches_tariff = reduce(
        operator.or_, (tariff.explains() for tariff in tariffs), lit(False)
    )
    return {
        "distance": col("distance_size"),
        "duration": col("duration_size") - duration_model.predict(),
        "fare": when(matches_tariff, 0.0).otherwise(
            _log_scale(col("fare_amount")) - _log_scale(fare_model.predict())
        ),
        "total": _log_scale(col("total_amount"), _SMALL_TOTAL)
        - _log_scale(total_model.predict(), _SMALL_TOTAL),
    }


def _standardise_residuals(residuals_df: DataFrame) -> dict[str, Column]:
    """Centre and scale each residual by its hourly median and tail quantiles. At most 96 rows are collected."""
    keys = ["signal", "hour"]
    unpivoted_df = residuals_df.unpivot("hour", list(_SIGNALS), "signal", "value")
    rounded_df = unpivoted_df.withColumn("value", rint(col("value") * 100) / 100)
    ranked_df = rank_values(materialize(count_values(rounded_df, keys, "value")), keys)
    quantiles = array(quantile(_TAIL), quantile(0.5), quantile(1 - _TAIL))
    stats = sorted(
        ranked_df.groupBy(*keys)
        .agg(F.sum("rows").alias("trips"), quantiles.alias("marks"))
        .collect()
    )

    signals = {}
    for name in _SIGNALS:
        hourly_stats = [row for row in stats if row.signal == name]
        lower, median, upper = (
            _lookup_by_hour(_smooth_hourly_quantiles(hourly_stats, index))
            for index in range(3)
        )
        deviation = col(name) - median
        tail_width = when(deviation > 0, upper - median).otherwise(median - lower)
        signals[name] = (
            _TAIL_SCORE * deviation / greatest(tail_width, lit(_MIN_TAIL_WIDTH))
        )
    return signals


def _lookup_by_hour(values: list[float]) -> Column:
    """Look up the value for each row's hour, using the last value when the hour is null."""
    return get(constant(values, "array<double>"), coalesce("hour", lit(_HOURS)))


def _smooth_hourly_quantiles(stats: list[Row], index: int) -> list[float]:
    """Shrink each hour's quantile at `index` towards the weighted mean of all hours. Sparse hours shrink the most."""
    overall_mean = sum(row.trips * row.marks[index] for row in stats) / max(
        sum(row.trips for row in stats), 1
    )
    smoothed = [overall_mean] * (_HOURS + 1)
    for row in stats:
        smoothed[row.hour] += (
            (row.marks[index] - overall_mean) * row.trips / (row.trips + _PRIOR_TRIPS)
        )
    return smoothed


def _date_signals(features_df: DataFrame) -> DataFrame:
    """Score dates: 0 down to a quarter of typical volume, plus 1.5 per halving. The window has one row per date."""
    daily_df = (
        features_df.where(col("trip_date").isNotNull()).groupBy("trip_date").count()
    )
    baseline = percentile("count", 0.25, col("count")).over(Window.partitionBy())
    return daily_df.select(
        "trip_date",
        greatest(1.5 * log2(baseline / 4 / col("count")), lit(0.0)).alias("date"),
    )


def _anomaly_reason() -> Column:
    """Report the first out-of-range value, since it distorts dependent predictions; otherwise the strongest signal."""
    range_violations = []
    strengths = [_signal_strength("date", lit("stray_date"))]
    for name, (column, cap) in _SIGNALS.items():
        range_violations.append(
            when(col(column) <= 0, f"low_{name}").when(
                col(column) > cap, f"high_{name}"
            )
        )
        strengths.append(
            _signal_strength(
                name, when(col(name) > 0, f"high_{name}").otherwise(f"low_{name}")
            )
        )
    return coalesce(*range_violations, greatest(*strengths)["label"])


def _signal_strength(name: str, label: Column) -> Column:
    return when(
        col(name) != 0, struct(F.abs(name).alias("strength"), label.alias("label"))
    )


def _log_scale(value: Column, scale: float = 1.0) -> Column:
    """Apply a signed log1p transform: logarithmic well above `scale`, but also defined for zero and negative values."""
    return signum(value) * log1p(F.abs(value) / scale)


def _sanitize_non_finite(value: Column) -> Column:
    """Replace NaN with null, and infinity with a very large finite value of the same sign."""
    return coalesce(finite_or_null(value), nanvl(signum(value), lit(None)) * 1e12)
