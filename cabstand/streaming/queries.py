"""Run the streaming jobs as backfills from a dataset folder, stopping and restarting between input batches.

Each query returns the job's output after the final micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstand.schema import RAW_COLUMNS, TRIP_COLUMNS
from cabstand.sources.datasets import raw_trips, read_dataset, stored_trips_table
from cabstand.sources.tables import read_table
from cabstand.streaming import ingest, live_reports
from cabstand.streaming.backfill import StreamJob, backfill
from cabstand.workspace import new_scratch_path


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips incrementally, continuing the ID sequence across restarts."""
    table_path = _backfill_raw_trips(spark, data_dir, ingest.stream_load_trips)
    return read_table(spark, table_path).select("record_no", *TRIP_COLUMNS)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream."""
    return read_table(
        spark, _backfill_raw_trips(spark, data_dir, ingest.stream_dedupe_trips)
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the KPIs for each pickup date."""
    return read_table(
        spark, _backfill_raw_trips(spark, data_dir, live_reports.stream_daily_kpis)
    )


def stream_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the counts for the hourly, passenger and distance charts."""
    return read_table(
        spark, _backfill_raw_trips(spark, data_dir, live_reports.stream_chart_counts)
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per district over one-hour windows that slide every 15 minutes."""
    job = partial(
        live_reports.stream_sliding_demand,
        zones=read_dataset(spark, data_dir, "city_zones"),
    )
    return live_reports.read_sliding_demand(
        spark, _backfill_raw_trips(spark, data_dir, job, "pickup_zone_id")
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CSV lines, quarantine malformed ones, and return a per-file summary."""
    table_path = new_scratch_path(spark, "typed")
    quarantine_path = new_scratch_path(spark, "quarantine")
    lines_df = read_dataset(spark, data_dir, "trip_csv_lines")
    backfill(
        partial(ingest.stream_csv_ingest, quarantine=quarantine_path),
        lines_df,
        "line_no",
        table_path,
    )
    return ingest.csv_ingest_summary(spark, table_path, quarantine_path)


def stream_apply_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amendment stream to the stored trips table."""
    table_path = stored_trips_table(spark, data_dir)
    job = partial(
        ingest.stream_apply_amendments, ledger=new_scratch_path(spark, "ledger")
    )
    backfill(
        job,
        read_dataset(spark, data_dir, "trip_amendments"),
        "amendment_id",
        table_path,
    )
    return read_table(spark, table_path)


def _backfill_raw_trips(
    spark: SparkSession, data_dir: str, job: StreamJob, *extra_columns: str
) -> str:
    table_path = new_scratch_path(spark, "stream")
    backfill(
        job,
        raw_trips(spark, data_dir).select("record_no", *RAW_COLUMNS, *extra_columns),
        "record_no",
        table_path,
    )
    return table_path
