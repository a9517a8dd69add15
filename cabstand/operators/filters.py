"""Report filter settings and trip filtering functions."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval

from cabstand.functions.clock import trip_date, trip_minutes
from cabstand.functions.numbers import positive_up_to

# Default upper bounds for distance (miles), fare (dollars) and valid trip duration (minutes).
MAX_DISTANCE = 30
MAX_FARE = 150
MAX_MINUTES = 180


@dataclass(frozen=True)
class TripFilter:
    """Filter settings for a report.

    Both dates are inclusive. If either is omitted, the report runs from the first to the last pickup.
    `max_distance` applies only to the histogram and scatter plot, and `max_fare` only to the scatter plot.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    max_distance: float = MAX_DISTANCE
    max_fare: float = MAX_FARE

    @property
    def has_dates(self) -> bool:
        """Whether both the start and end dates are set."""
        return self.start_date is not None and self.end_date is not None

    def in_histogram(self) -> Column:
        """True for distances between zero and `max_distance`, inclusive."""
        return col("trip_distance").between(0, self.max_distance)

    def in_scatter(self) -> Column:
        """True where distance and fare are both positive and within their upper bounds."""
        distance = col("trip_distance")
        fare = col("fare_amount")
        return positive_up_to(distance, self.max_distance) & positive_up_to(
            fare, self.max_fare
        )


DEFAULT_FILTER = TripFilter()


def filter_pickup_dates(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Keep trips picked up within the filter's date range. Partitions for other dates are pruned.

    The default range includes every trip with a non-null pickup time, so it needs no lookup of the table's bounds.
    """
    dated_trips = trips.where(col("pickup_datetime").isNotNull())
    if not trip_filter.has_dates:
        return dated_trips
    return dated_trips.where(
        trip_date(trips).between(trip_filter.start_date, trip_filter.end_date)
    )


def filter_not_null(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop trips with a null in any of `columns`. Unlike `dropna`, this keeps NaN and is pushed down to Parquet."""
    for name in columns:
        trips = trips.where(col(name).isNotNull())
    return trips


def scatter_trips(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Keep trips that qualify for the fare vs. distance scatter plot."""
    return filter_pickup_dates(trips, trip_filter).where(trip_filter.in_scatter())


def filter_valid_duration_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid distance and duration, and add the duration as `minutes`."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    is_valid_duration = (dropoff > pickup) & (
        dropoff - pickup <= make_dt_interval(mins=lit(MAX_MINUTES))
    )
    return trips.where(
        positive_up_to(col("trip_distance"), MAX_DISTANCE) & is_valid_duration
    ).withColumn("minutes", trip_minutes())


def filter_valid_fare_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid fare, then apply `filter_valid_duration_trips`."""
    return filter_valid_duration_trips(
        trips.where(positive_up_to(col("fare_amount"), MAX_FARE))
    )
