"""Entry points that run the data quality checks against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.quality import deliveries, matching, outliers, volume
from cabstand.sources.datasets import raw_trips, stored_trips


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six loaded columns per delivery month."""
    return deliveries.raw_column_profile(raw_trips(spark, data_dir))


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and incorrectly timestamped trips in each monthly file."""
    return deliveries.out_of_month_pickups(raw_trips(spark, data_dir))


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals against the sum of their charges, per delivery month and fleet."""
    return deliveries.total_reconciliation(raw_trips(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each delivery month's numeric columns drift from the stored trips."""
    return deliveries.distribution_drift(
        stored_trips(spark, data_dir), raw_trips(spark, data_dir)
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivered trips and count the occurrences of each."""
    return matching.dedupe_trips(raw_trips(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a full refresh would keep, remove and add per pickup date."""
    return matching.reload_diff(
        stored_trips(spark, data_dir), raw_trips(spark, data_dir)
    )


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each refund with the charge it reverses."""
    return matching.refund_pairs(stored_trips(spark, data_dir))


def implausible_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with missing or implausible values per date."""
    return outliers.implausible_trip_counts(stored_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier among trips of similar distance."""
    return outliers.fare_outliers(stored_trips(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with anomalously high or low trip counts."""
    return volume.hourly_volume_anomalies(stored_trips(spark, data_dir))


def pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 30 minutes between consecutive pickups."""
    return volume.pickup_gaps(stored_trips(spark, data_dir))
