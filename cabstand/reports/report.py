"""Build the full trip report for a single filter, sharing table scans across panels."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from cabstand.functions import totals
from cabstand.functions.bins import bin_range
from cabstand.functions.clock import pickup_date, pickup_hour
from cabstand.operators.filters import (
    DEFAULT_FILTER,
    TripFilter,
    filter_not_null,
    filter_pickup_dates,
)
from cabstand.operators.ordering import order_by_key
from cabstand.reports import panels
from cabstand.workspace import materialize

log = logging.getLogger(__name__)

NO_DATA = "no data: no trip matches the filters"

# Maps each panel to its (label, value) columns, which become `item` and `figure` in the long-format report.
_PANEL_COLUMNS = {
    "hour": ("pickup_hour", "trip_count"),
    "day": ("trip_date", "trip_count"),
    "passengers": ("passenger_count", "trip_count"),
    "distance": ("bin", "trip_count"),
    "scatter": ("id", "fare_amount"),
    "preview": ("id", "total_amount"),
}


@dataclass(frozen=True)
class TripReport:
    """Results of a trip report.

    `dates` has one row with the min and max pickup date of the unfiltered trips and the selected start and end date.
    `overview` has one row with the min and max pickup date of the matching trips and the headline metrics.
    `panels` contains kpi, hour, day and passengers, plus distance, scatter and preview in a full report. It is empty
    if no trips match.
    """

    dates: DataFrame
    overview: DataFrame
    panels: Mapping[str, DataFrame]

    @property
    def has_data(self) -> bool:
        """Whether any trip matches the filter."""
        return bool(self.panels)

    def as_one_table(self) -> DataFrame:
        """Union all panels into a long-format table of `panel`, `item` and `figure`, empty if no trips match."""
        kpi_columns = [
            col(name).cast("double")
            for name in self.overview.drop("min_date", "max_date").columns
        ]
        kpis = self.overview.select(*kpi_columns).unpivot([], None, "item", "figure")
        panel_dfs = [
            kpis.select(lit("kpi").alias("panel"), "*").where(lit(self.has_data))
        ]
        panel_dfs += [
            self.panels[name].select(
                lit(name), col(label_col).cast("string"), col(value_col).cast("double")
            )
            for name, (label_col, value_col) in _PANEL_COLUMNS.items()
            if name in self.panels
        ]
        return reduce(DataFrame.union, panel_dfs)


def trip_report(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> TripReport:
    """Build the full trip report.

    One eager scan aggregates trips by date, hour and passenger count. The resulting cube provides four panels and the
    histogram range. The histogram, scatter, preview and `dates` are lazy and read the trips when evaluated.
    """
    distance_in_range = when(trip_filter.in_histogram(), col("trip_distance"))
    distance_bounds = [
        F.min(distance_in_range).alias("shortest"),
        F.max(distance_in_range).alias("longest"),
    ]
    cube = materialize(
        build_report_cube(filter_pickup_dates(trips, trip_filter), *distance_bounds)
    )
    dates = _with_selected_dates(panels.pickup_date_bounds(trips), trip_filter)
    overview = _overview(cube)

    has_data, value_range = cube.agg(
        count("*") > 0, bin_range(F.min("shortest"), F.max("longest"))
    ).first()
    if not has_data:
        log.warning(NO_DATA)
        return TripReport(dates, overview, {})
    range_literal = struct(
        lit(value_range.lo).alias("lo"), lit(value_range.hi).alias("hi")
    )
    detail_panels = {
        "distance": panels.compute_histogram(
            panels.distance_values(trips, trip_filter),
            range_literal,
            panels.HISTOGRAM_BINS,
        ),
        "scatter": panels.fare_distance_sample(trips, trip_filter),
        "preview": panels.trip_preview(trips, trip_filter),
    }
    return TripReport(dates, overview, _summary_panels(cube, overview) | detail_panels)


def build_report_cube(
    trips: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates of the headline metrics per pickup date, pickup hour and passenger count."""
    grain = [
        pickup_date().alias("trip_date"),
        pickup_hour().alias("pickup_hour"),
        "passenger_count",
    ]
    return trips.groupBy(*grain, *by).agg(*totals.partial_aggregates(), *extra_aggs)


def report_from_cube(
    cube: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> TripReport:
    """Build the kpi, hour, day and passengers panels from stored `build_report_cube` output, without scanning trips."""
    trip_date = col("trip_date")
    filtered_cube = cube.where(
        trip_date.between(trip_filter.start_date, trip_filter.end_date)
        if trip_filter.has_dates
        else trip_date.isNotNull()
    )
    dates = _with_selected_dates(cube.agg(*_date_bounds()), trip_filter)
    overview = _overview(filtered_cube)
    if filtered_cube.isEmpty():
        log.warning(NO_DATA)
        return TripReport(dates, overview, {})
    return TripReport(dates, overview, _summary_panels(filtered_cube, overview))


def _date_bounds() -> list[Column]:
    return [F.min("trip_date").alias("min_date"), F.max("trip_date").alias("max_date")]


def _with_selected_dates(bounds: DataFrame, trip_filter: TripFilter) -> DataFrame:
    endpoints = (
        map(lit, (trip_filter.start_date, trip_filter.end_date))
        if trip_filter.has_dates
        else map(col, bounds.columns)
    )
    return bounds.withColumns(dict(zip(("selected_start", "selected_end"), endpoints)))


def _overview(cube: DataFrame) -> DataFrame:
    return cube.agg(*_date_bounds(), *totals.merge_partial_aggregates()).select(
        "min_date", "max_date", *totals.headline_metrics()
    )


def _summary_panels(cube: DataFrame, overview: DataFrame) -> dict[str, DataFrame]:
    charts = {
        name: _sum_trips_by(cube, _PANEL_COLUMNS[name][0])
        for name in ("hour", "day", "passengers")
    }
    return {"kpi": overview.drop("min_date", "max_date"), **charts}


def _sum_trips_by(cube: DataFrame, key: str) -> DataFrame:
    return order_by_key(
        filter_not_null(cube, [key])
        .groupBy(key)
        .agg(F.sum("total_trips").alias("trip_count")),
        key,
    )
