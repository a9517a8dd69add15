"""Run the models on a dataset directory. Test errors and cluster profiles are logged."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, forecast, predictions, robust, tariffs, zone_flow
from cabstand.sources.datasets import raw_trips, read_dataset, stored_trips

log = logging.getLogger(__name__)

# Cutoff dates for the train/test splits.
FIRST_TEST_PICKUP = dt.date(2025, 1, 1)
FIRST_TEST_DELIVERY = dt.date(2025, 3, 1)
FORECAST_WEEK = dt.date(2025, 1, 25)


def robust_fare_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and per-mile rate with a fit that is robust to flat and negotiated fares."""
    return robust.robust_fare_line(stored_trips(spark, data_dir))


def clipped_measure_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped bounds and means for distance, fare and total."""
    return robust.clipped_measure_limits(stored_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's long-run share of cabs using PageRank."""
    return zone_flow.zone_flow_rank(
        raw_trips(spark, data_dir), read_dataset(spark, data_dir, "city_zones")
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips from January 2025 onward."""
    return predictions.fare_model(
        stored_trips(spark, data_dir), FIRST_TEST_PICKUP
    ).predictions


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations in minutes for the monthly files from March 2025 onward."""
    return predictions.duration_model(
        raw_trips(spark, data_dir), FIRST_TEST_DELIVERY
    ).predictions


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict passenger counts where missing, and for the monthly files from March 2025 onward."""
    return predictions.impute_passenger_count(
        raw_trips(spark, data_dir), FIRST_TEST_DELIVERY
    ).predictions


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly trip counts for the last seven days of January 2025."""
    return forecast.hourly_demand_forecast(
        stored_trips(spark, data_dir), FORECAST_WEEK
    ).predictions


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and the reason for it."""
    return anomalies.trip_anomaly_scores(stored_trips(spark, data_dir))


def fare_tariff_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred tariff for each trip."""
    return tariffs.fare_tariff_discovery(stored_trips(spark, data_dir)).members


def fare_tariff_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered tariffs with their rates and trip counts."""
    return tariffs.fare_tariff_discovery(stored_trips(spark, data_dir)).profiles
