"""Infer tariffs from trip data without using rate codes, and assign each trip to one.

A tariff is a plane, fare = base + per mile * miles + per minute * minutes, with a narrow tolerance; a flat fare has
zero slopes. One scan aggregates the trips into weighted grid cells. Each iteration runs a Hough transform, in which
unmatched cells vote for the planes through them, then refits the strongest peaks together and compares the best with
the most frequent fares. The search stops only when no plane or fare meets the support and contrast thresholds.
"""

import math
import statistics
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    rint,
    struct,
    when,
)

from cabstand.functions.clock import trip_minutes
from cabstand.functions.numbers import constant, finite_or_null
from cabstand.models.regression import LinearModel
from cabstand.operators.filters import filter_valid_fare_trips
from cabstand.workspace import materialize

_RATE_FEATURES = ("trip_distance", "minutes")
_METERED_MODEL = LinearModel("fare_amount", _RATE_FEATURES)

# Grid resolution in cells per mile, minute and dollar: fine for fitting, coarse for voting.
_FINE_GRID = {"trip_distance": 20, "minutes": 4, "fare_amount": 100}
_VOTING_GRID = {"trip_distance": 4, "minutes": 1, "fare_amount": 2}
# Candidate rates for voting, up to $44 per mile and $5 per minute. Refitted rates are not limited to these.
_PER_MILE_RATES = [0.0, *(0.25 * 1.15**step for step in range(38))]
_PER_MINUTE_RATES = [0.0, *(0.05 * 1.3**step for step in range(19))]
_PEAKS_PER_ROUND = 16
_REFITS = 4
_NEIGHBOURING_BANDS = 4

_MIN_TRIPS = 12
# Minimum ratio of a tariff's trip count to the mean of neighbouring bands, or to the median for fares of its kind.
_MIN_CONTRAST = 4
# A small slope always captures a few more trips, so a metered tariff must beat a flat one by this factor.
_LEVEL_ADVANTAGE = 1.2


@dataclass(frozen=True)
class TariffSearchConfig:
    """Search settings: fare tolerance, minimum share of trips per tariff, and the increment of negotiated fares.

    A fare paid on at least `sure_share` of all trips is a flat tariff, regardless of how frequent other fares are.
    """

    tolerance: float = 0.5
    min_share: float = 0.002
    sure_share: float = 0.02
    round_amount: float = 5.0


DEFAULT_SEARCH = TariffSearchConfig()


@dataclass(frozen=True)
class Tariff:
    """A discovered tariff with its trip count and typical distance range."""

    plane: LinearModel
    trips: int
    shortest: float
    longest: float
    tolerance: float

    def explains(self) -> Column:
        """True for trips within this tariff's fare tolerance and distance range. Requires a `minutes` column."""
        return _is_within_tolerance(self.plane, self.tolerance) & col(
            "trip_distance"
        ).between(self.shortest, self.longest)


@dataclass(frozen=True)
class TariffResult:
    """`members` has one row per trip; `profiles` has one per tariff or fallback category, with rates and trip count."""

    members: DataFrame
    profiles: DataFrame


def fare_tariff_discovery(
    trips: DataFrame, config: TariffSearchConfig = DEFAULT_SEARCH
) -> TariffResult:
    """Label each trip with its `tariff`, `tariff_kind`, the tariff's rates and the resulting expected fare.

    Discovered tariffs are 'metered' or 'flat'. Unmatched trips are 'unknown' if a value is missing, 'negotiated' if
    the fare is a round amount, and otherwise 'irregular'. Refunds are matched on the absolute value of the fare.
    """
    planes = [
        tariff.plane for tariff in find_tariffs(filter_valid_fare_trips(trips), config)
    ]
    measures = trips.select(
        "id", "trip_distance", trip_minutes().alias("minutes"), "fare_amount"
    )
    assignments = measures.withColumn("match", _best_match(planes, config)).select(
        *measures.columns, "match.*"
    )
    assignments = assignments.drop("miss")
    profiles = assignments.groupBy(
        "tariff", "tariff_kind", "base_fare", "per_mile", "per_minute"
    ).agg(
        count("*").alias("trip_count"),
        avg(finite_or_null(F.abs("fare_amount"))).alias("avg_fare"),
        avg(F.abs(F.abs("fare_amount") - col("tariff_fare"))).alias("avg_miss"),
    )
    return TariffResult(assignments, profiles.orderBy(desc("trip_count"), "tariff"))


def find_tariffs(
    valid_trips: DataFrame, config: TariffSearchConfig = DEFAULT_SEARCH
) -> list[Tariff]:
    """Find the tariffs in the output of `filter_valid_fare_trips`, most used first."""
    unmatched_cells = materialize(
        _aggregate_grid_cells(valid_trips.withColumn("trips", lit(1)), _FINE_GRID)
    )
    total_trips = unmatched_cells.agg(F.sum("trips")).first()[0] or 0
    min_trips = max(config.min_share * total_trips, _MIN_TRIPS)
    tariffs: list[Tariff] = []
    while True:
        metered = _find_best_metered_tariff(unmatched_cells, min_trips, config)
        flat_tariffs = _find_flat_fares(
            unmatched_cells, min_trips, config.sure_share * total_trips, config
        )
        accepted = [
            flat
            for flat in flat_tariffs
            if not metered or _LEVEL_ADVANTAGE * flat.trips >= metered.trips
        ]
        if not accepted and not metered:
            return tariffs
        for tariff in accepted or [metered]:
            tariffs.append(tariff)
            unmatched_cells = unmatched_cells.where(
                ~_is_within_tolerance(tariff.plane, config.tolerance)
            )


def _aggregate_grid_cells(df: DataFrame, grid: dict[str, int]) -> DataFrame:
    """Compute total `trips` and weighted means per non-empty grid cell. The trip validity caps bound the cell count."""
    trip_count = col("trips")
    bin_keys = (
        rint(col(name) * cells_per_unit) for name, cells_per_unit in grid.items()
    )
    means = (
        (F.sum(trip_count * col(name)) / F.sum(trip_count)).alias(name) for name in grid
    )
    return (
        df.groupBy(*bin_keys)
        .agg(F.sum(trip_count).alias("trips"), *means)
        .select("trips", *grid)
    )


def _find_flat_fares(
    cells: DataFrame,
    min_trips: float,
    auto_accept_trips: float,
    config: TariffSearchConfig,
) -> list[Tariff]:
    """Find unusually frequent fares, most frequent first. Round and non-round fares are compared separately."""
    fares = (
        cells.groupBy(F.round("fare_amount", 2).alias("fare"))
        .agg(*_usage_aggregates(col("trips")))
        .collect()
    )
    flat_tariffs = []
    for is_round in (True, False):
        group = [
            row for row in fares if (row.fare % config.round_amount == 0) == is_round
        ]
        threshold = max(
            min_trips,
            min(
                auto_accept_trips,
                _MIN_CONTRAST * statistics.median([row.held for row in group] or [0]),
            ),
        )
        flat_tariffs += [
            _build_tariff(LinearModel("fare_amount", intercept=row.fare), row, config)
            for row in group
            if row.held >= threshold
        ]
    return sorted(
        flat_tariffs, key=lambda tariff: (-tariff.trips, tariff.plane.intercept)
    )


def _find_best_metered_tariff(
    cells: DataFrame, min_trips: float, config: TariffSearchConfig
) -> Tariff | None:
    """Refit the Hough peaks and return the most used one with sufficient support, contrast and fare range, if any."""
    planes, scores = _find_peak_planes(cells, config), []
    for _ in range(_REFITS if planes else 0):
        scores = _score_planes(cells, planes, config)
        planes = [_METERED_MODEL.refit(score.moments) for score in scores]
    candidates = [
        _build_tariff(plane, score, config)
        for plane, score in zip(planes, scores)
        if score.held >= max(min_trips, _MIN_CONTRAST * score.beside)
        and score.fare_range > 4 * config.tolerance
    ]
    return max(
        candidates,
        key=lambda tariff: (tariff.trips, -tariff.plane.spread),
        default=None,
    )


def _find_peak_planes(
    cells: DataFrame, config: TariffSearchConfig
) -> list[LinearModel]:
    """Return the planes whose votes most exceed those of neighbouring parallel planes. Round fares are excluded."""
    coarse_cells = _aggregate_grid_cells(
        cells.where(F.round("fare_amount", 2) % config.round_amount != 0), _VOTING_GRID
    )
    coarse_cells = coarse_cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism
    )
    cell_rates = coarse_cells.withColumn(
        "per_mile", explode(constant(_PER_MILE_RATES, "array<double>"))
    )
    cell_rates = cell_rates.withColumn(
        "per_minute", explode(constant(_PER_MINUTE_RATES, "array<double>"))
    )
    band = rint(
        expr("fare_amount - per_mile * trip_distance - per_minute * minutes")
        / (2 * config.tolerance)
    )
    binned_df = cell_rates.withColumn("band", band.cast("long")).where(
        col("band") >= -_NEIGHBOURING_BANDS
    )
    votes = binned_df.groupBy("per_mile", "per_minute", "band").agg(
        F.sum("trips").alias("votes")
    )

    window = Window.partitionBy("per_mile", "per_minute").orderBy("band")
    neighbour_votes = F.sum("votes").over(
        window.rangeBetween(-_NEIGHBOURING_BANDS, _NEIGHBOURING_BANDS)
    ) - col("votes")
    scored_df = votes.withColumn(
        "excess", col("votes") - neighbour_votes / _NEIGHBOURING_BANDS
    )
    peaks = scored_df.orderBy(desc("excess"), "per_mile", "per_minute", "band").take(
        _PEAKS_PER_ROUND
    )
    return [
        LinearModel(
            "fare_amount",
            _RATE_FEATURES,
            2 * config.tolerance * peak.band,
            (peak.per_mile, peak.per_minute),
        )
        for peak in peaks
    ]


def _score_planes(
    cells: DataFrame, planes: list[LinearModel], config: TariffSearchConfig
) -> list[Row]:
    """Compute each plane's `_usage_aggregates`, inlier `moments` and mean trips per neighbouring band in one pass."""
    coefficients = constant(
        [[plane.intercept, *plane.slopes] for plane in planes], "array<array<double>>"
    )
    scaled_error = (
        expr(
            "abs(fare_amount - rates[0] - rates[1] * trip_distance - rates[2] * minutes)"
        )
        / config.tolerance
    )
    nearby_cells = cells.select(
        "*", posexplode(coefficients).alias("plane", "rates")
    ).where(scaled_error <= 1 + 2 * _NEIGHBOURING_BANDS)
    inlier_count = when(scaled_error <= 1, col("trips"))
    inlier_fare = when(scaled_error <= 1, col("fare_amount"))
    scores = nearby_cells.groupBy("plane").agg(
        *_usage_aggregates(inlier_count),
        _METERED_MODEL.moments(inlier_count).alias("moments"),
        (F.max(inlier_fare) - F.min(inlier_fare)).alias("fare_range"),
        ((F.sum("trips") - F.sum(inlier_count)) / (2 * _NEIGHBOURING_BANDS)).alias(
            "beside"
        ),
    )
    return sorted(scores.where("held > 0").collect())


def _usage_aggregates(trip_count: Column) -> list[Column]:
    """Build aggregates for the total trip count (`held`) and the weighted mean and mean square of log distance."""
    log_miles = log("trip_distance")
    return [
        F.sum(trip_count).alias("held"),
        (F.sum(trip_count * log_miles) / F.sum(trip_count)).alias("middle"),
        (F.sum(trip_count * log_miles * log_miles) / F.sum(trip_count)).alias("square"),
    ]


def _build_tariff(plane: LinearModel, usage: Row, config: TariffSearchConfig) -> Tariff:
    margin = 3 * math.sqrt(max(usage.square - usage.middle**2, 0.0)) + 0.01
    return Tariff(
        plane,
        usage.held,
        math.exp(usage.middle - margin),
        math.exp(usage.middle + margin),
        config.tolerance,
    )


def _is_within_tolerance(plane: LinearModel, tolerance: float) -> Column:
    return F.abs(col("fare_amount") - plane.predict()) <= tolerance


def _best_match(planes: list[LinearModel], config: TariffSearchConfig) -> Column:
    """Return the closest tariff within tolerance, or a fallback category if none matches."""
    fare = finite_or_null(F.abs("fare_amount"))
    is_unknown = (
        fare.isNull()
        | finite_or_null(col("trip_distance")).isNull()
        | col("minutes").isNull()
    )
    is_round = (fare > 0) & (fare % config.round_amount == 0)
    fallback = (
        when(is_unknown, "unknown").when(is_round, "negotiated").otherwise("irregular")
    )
    null_rates = [lit(None).cast("double")] * 4
    matches = [_match_struct(lit(float("inf")), fallback, fallback, *null_rates)]
    for number, plane in enumerate(planes, start=1):
        kind = "metered" if plane.features else "flat"
        rates = map(lit, (plane.intercept, *(plane.slopes or (0.0, 0.0))))
        abs_error = F.abs(fare - plane.predict())
        match = _match_struct(
            abs_error, lit(f"{kind}_{number}"), lit(kind), *rates, plane.predict()
        )
        matches.append(when(abs_error <= config.tolerance, match))
    return array_min(array(*matches))


def _match_struct(*fields: Column) -> Column:
    names = (
        "miss",
        "tariff",
        "tariff_kind",
        "base_fare",
        "per_mile",
        "per_minute",
        "tariff_fare",
    )
    return struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )
