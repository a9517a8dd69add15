"""Entry points that run each report on a dataset directory, with default filters unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.reports import (
    estimates,
    fares,
    panels,
    report,
    requests,
    traffic,
    trends,
    zones,
)
from cabstand.sources.datasets import (
    WINTER_FILTER,
    raw_trips,
    read_dataset,
    stored_trips,
)
from cabstand.sources.tables import save_table
from cabstand.workspace import new_scratch_path


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven report panels as one table."""
    return report.trip_report(stored_trips(spark, data_dir)).as_one_table()


def trip_report_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for 10 November 2024 through 24 January 2025, capped at 10 miles and 60 dollars."""
    return report.trip_report(
        stored_trips(spark, data_dir), WINTER_FILTER
    ).as_one_table()


def report_from_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the report cube, then build four panels from it alone for 10 November 2024 through 24 January 2025."""
    cube = save_table(
        report.build_report_cube(stored_trips(spark, data_dir)),
        new_scratch_path(spark, "cube"),
    )
    return report.report_from_cube(cube, WINTER_FILTER).as_one_table()


def report_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip date coverage within and around each report request's date range."""
    requests_df = read_dataset(spark, data_dir, "filter_requests")
    return requests.report_date_coverage(stored_trips(spark, data_dir), requests_df)


def pickup_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last pickup date."""
    return panels.pickup_date_bounds(stored_trips(spark, data_dir))


def trips_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips picked up from 10 November 2024 through 24 January 2025."""
    return panels.trips_in_date_range(stored_trips(spark, data_dir), WINTER_FILTER)


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average fare, average distance and revenue."""
    return panels.trip_kpis(stored_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of day."""
    return panels.trips_by_hour(stored_trips(spark, data_dir))


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup date."""
    return panels.daily_trip_trend(stored_trips(spark, data_dir))


def passenger_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per passenger count."""
    return panels.passenger_distribution(stored_trips(spark, data_dir))


def distance_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trip distances within the cap."""
    return panels.distance_values(stored_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of distances within the cap."""
    return panels.distance_histogram(stored_trips(spark, data_dir))


def fare_distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and fare of every trip within both caps."""
    return panels.fare_distance_pairs(stored_trips(spark, data_dir))


def fare_distance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and fare of the first 5,000 trips within both caps."""
    return panels.fare_distance_sample(stored_trips(spark, data_dir)).drop("id")


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 trips in load order."""
    return panels.trip_preview(stored_trips(spark, data_dir))


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics for each report request."""
    return requests.request_kpis(
        stored_trips(spark, data_dir), _requests(spark, data_dir)
    )


def request_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly, daily and passenger chart counts for each report request."""
    return requests.request_chart_counts(
        stored_trips(spark, data_dir), _requests(spark, data_dir)
    )


def request_distance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance histogram for each report request."""
    return requests.request_distance_histograms(
        stored_trips(spark, data_dir), _requests(spark, data_dir)
    )


def request_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 trips for each report request."""
    return requests.request_previews(
        stored_trips(spark, data_dir), _requests(spark, data_dir)
    )


def approx_request_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th-percentile fare for each report request from stored daily sketches."""
    sketches = requests.write_daily_fare_sketches(
        stored_trips(spark, data_dir), new_scratch_path(spark, "fare-sketches")
    )
    return requests.request_fare_quantiles(sketches, _requests(spark, data_dir))


def weekly_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs and their week-over-week change."""
    return trends.weekly_kpi_change(stored_trips(spark, data_dir))


def daily_trend_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with a seven-day moving average and month-to-date totals."""
    return trends.daily_trend_smoothed(stored_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand, fare and passenger metrics for each hour of the week."""
    return trends.weekday_hour_profile(stored_trips(spark, data_dir))


def top_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trips by total amount for each date."""
    return trends.top_trips_by_day(stored_trips(spark, data_dir))


def fare_distance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in one-mile by five-dollar bins."""
    return fares.fare_distance_density(stored_trips(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics for each one-mile distance band."""
    return fares.fare_by_distance_band(stored_trips(spark, data_dir))


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance, per pickup hour and overall."""
    return fares.fare_distance_fit(stored_trips(spark, data_dir))


def cap_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips included for every combination of distance and fare caps."""
    return fares.cap_coverage_grid(stored_trips(spark, data_dir))


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by decile of trip total amount."""
    return fares.revenue_deciles(stored_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration and speed statistics for each hour of day."""
    return traffic.speed_by_hour(stored_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each clock hour."""
    return traffic.peak_trips_under_way(stored_trips(spark, data_dir))


def zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each pickup zone."""
    return zones.zone_kpis(
        raw_trips(spark, data_dir), read_dataset(spark, data_dir, "city_zones")
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by trip count for each pickup zone."""
    return zones.top_routes(raw_trips(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of distance, fare and total amount."""
    return estimates.approx_measure_quantiles(stored_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip count per delivery month and overall."""
    return estimates.approx_distinct_trips(raw_trips(spark, data_dir))


def approx_frequent_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (distance, fare) pairs."""
    return estimates.approx_frequent_fares(stored_trips(spark, data_dir))


def sampled_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the headline metrics from a stored 10% sample."""
    sample = estimates.write_trip_sample(
        stored_trips(spark, data_dir), new_scratch_path(spark, "sample")
    )
    return estimates.estimate_kpis_from_sample(sample)


def fare_distance_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 scatter plot points uniformly from all trips within both caps."""
    return estimates.fare_distance_random_sample(stored_trips(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "filter_requests")
