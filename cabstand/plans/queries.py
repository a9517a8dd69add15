"""Entry points that run the load and maintenance jobs against a dataset directory.

The input datasets are read-only: each query writes its own table in the shared directory and reads it back.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod

from cabstand.functions.clock import pickup_date
from cabstand.functions.totals import total_revenue_agg
from cabstand.operators.skew import lookup_join
from cabstand.plans import (
    amendments,
    full_loads,
    history,
    incremental_loads,
    layout,
    quarantine,
    retention,
    roll_forward,
    summaries,
)
from cabstand.plans.cube import refresh_cube
from cabstand.schema import DATE_PARTITION_COLUMN, TRIP_COLUMNS
from cabstand.sources.csv_files import screened_lines
from cabstand.sources.datasets import (
    LAST_STORED_MONTH,
    dataset_path,
    raw_trips,
    read_dataset,
    stored_trips,
    stored_trips_table,
)
from cabstand.sources.raw_files import delivery_months
from cabstand.sources.tables import open_table, read_table, save_table
from cabstand.sources.trips_table import (
    add_trips,
    create_trips_table,
    replace_trips,
    reset_table,
)
from cabstand.workspace import materialize, new_scratch_path

_FRAGMENTING_APPENDS = 4


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw trip files into a trips table."""
    table = new_scratch_path(spark, "trips")
    full_loads.load_trips(spark, dataset_path(data_dir, "raw_trips"), table)
    return read_table(spark, table)


def reload_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the stored trips table from the January 2025 delivery."""
    table = stored_trips_table(spark, data_dir)
    full_loads.reload_trips(raw_trips(spark, data_dir), table, LAST_STORED_MONTH)
    return read_table(spark, table)


def load_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy archive files, then the current files, into one trips table."""
    table = new_scratch_path(spark, "trips")
    source_paths = [
        dataset_path(data_dir, name) for name in ("archive_trips", "raw_trips")
    ]
    full_loads.load_mixed_layouts(spark, source_paths, table)
    return read_table(spark, table)


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV transfer files into a trips table, skipping any file with an invalid line."""
    table = new_scratch_path(spark, "trips")
    full_loads.bulk_load_lines(read_dataset(spark, data_dir, "trip_csv_lines"), table)
    return read_table(spark, table)


def rejected_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV transfer file that a bulk load rejects, with its invalid line count and first invalid line."""
    with screened_lines(
        read_dataset(spark, data_dir, "trip_csv_lines"), allow_infinite=True
    ) as (_, invalid_lines):
        return save_table(
            full_loads.summarize_rejected_files(invalid_lines),
            new_scratch_path(spark, "rejected"),
        )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw trip files and return the load's row counts with the new table's date range and KPIs."""
    counts, report = full_loads.load_and_report(
        spark, dataset_path(data_dir, "raw_trips"), new_scratch_path(spark, "trips")
    )
    return report.overview.select(
        lit(counts.rows_ready).cast("long").alias("rows_ready"),
        lit(counts.rows_loaded).cast("long").alias("rows_loaded"),
        "*",
    )


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw trip files and reconcile row counts per file."""
    return full_loads.load_row_counts(
        raw_trips(spark, data_dir), new_scratch_path(spark, "trips")
    )


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries after January 2025 to the stored trips in two runs: one month, then the rest."""
    table = stored_trips_table(spark, data_dir)
    raw = raw_trips(spark, data_dir)
    incremental_loads.append_new_months(raw, table, LAST_STORED_MONTH, max_months=1)
    incremental_loads.append_new_months(raw, table)
    return read_table(spark, table)


def replace_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored trips for January 2025 with the redelivered data."""
    table = stored_trips_table(spark, data_dir)
    incremental_loads.replace_trip_month(
        raw_trips(spark, data_dir), table, LAST_STORED_MONTH
    )
    return read_table(spark, table)


def insert_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivered trips that are missing from the stored trips table."""
    table = stored_trips_table(spark, data_dir)
    incremental_loads.insert_missing_trips(raw_trips(spark, data_dir), table)
    return read_table(spark, table)


def merge_trip_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the amendment feed into the stored trips."""
    table = stored_trips_table(spark, data_dir)
    amendments.merge_trip_amendments(
        read_dataset(spark, data_dir, "trip_amendments"), table
    )
    return read_table(spark, table)


def roll_forward_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge amendments into the stored trips, append the deliveries after January 2025, and reconcile by date."""
    table = stored_trips_table(spark, data_dir)
    refresh_cube(open_table(spark, table))
    feed = read_dataset(spark, data_dir, "trip_amendments")
    raw = raw_trips(spark, data_dir)
    return roll_forward.roll_forward_trips(
        feed, raw, table, new_scratch_path(spark, "quarantine"), LAST_STORED_MONTH
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stored or amended trip with its validity interval."""
    feed = read_dataset(spark, data_dir, "trip_amendments")
    return history.trip_version_history(
        stored_trips(spark, data_dir), feed, new_scratch_path(spark, "history")
    )


def compact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips in four appends, compact the table, and return each trip with its date's file count."""
    table = new_scratch_path(spark, "trips")
    trips = stored_trips(spark, data_dir)
    for remainder in range(_FRAGMENTING_APPENDS):
        batch = trips.where(pmod("id", lit(_FRAGMENTING_APPENDS)) == remainder)
        add_trips(create_trips_table(spark, table), batch, batch.count())
    layout.compact_trips(spark, table)
    compacted = open_table(spark, table)
    date_key = coalesce(col(DATE_PARTITION_COLUMN).cast("string"), lit(""))
    file_counts = layout.count_files_by_date(compacted).select(
        date_key.alias("day"), "date_files"
    )
    joined = lookup_join(
        compacted.read().withColumn("day", date_key),
        file_counts,
        ["day"],
        spread_by="id",
    )
    return joined.select(*TRIP_COLUMNS, "date_files")


def purge_superseded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, reload and amend the trips, purge superseded files, and summarise the remaining storage by date."""
    table = stored_trips_table(spark, data_dir)
    replace_trips(stored_trips(spark, data_dir), table)
    amendments.merge_trip_amendments(
        read_dataset(spark, data_dir, "trip_amendments"), table
    )
    retention.purge_superseded(spark, table)
    return retention.summarize_storage(spark, table)


def query_trips_by_name(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return summary statistics for a new table, queried by name in SQL after create, load, reload and append."""
    name, raw, stage_stats = (
        name or f"trips_{uuid.uuid4().hex}",
        raw_trips(spark, data_dir),
        [],
    )
    table = create_trips_table(
        spark, new_scratch_path(spark, "trips"), name=name
    ).location

    def record_stats(stage: str) -> None:
        stats = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name}).agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min(pickup_date()).alias("min_date"),
            F.max(pickup_date()).alias("max_date"),
            total_revenue_agg("total_amount"),
        )
        stage_stats.append(materialize(stats))

    record_stats("created")
    replace_trips(stored_trips(spark, data_dir), table)
    record_stats("stored")
    months = delivery_months(raw)
    reload_months = [
        month for month in months if month.replace(day=1) <= LAST_STORED_MONTH
    ]
    reloaded = incremental_loads.stage_months(
        reset_table(open_table(spark, table)), raw, reload_months
    )[0].publish()
    record_stats("reloaded")
    incremental_loads.stage_months(reloaded, raw, months[len(reload_months) :])[
        0
    ].publish()
    record_stats("appended")
    return reduce(DataFrame.union, stage_stats)


def quarantine_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trips that cleaning drops and return each one's missing columns."""
    result = quarantine.quarantine_incomplete_trips(
        raw_trips(spark, data_dir),
        new_scratch_path(spark, "complete"),
        new_scratch_path(spark, "quarantine"),
    )
    return result.quarantined.select(
        "record_no", "source_file", "missing_columns", "missing_count"
    )


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV transfer lines and return each with its rejection reason."""
    lines = read_dataset(spark, data_dir, "trip_csv_lines")
    result = quarantine.quarantine_csv_lines(
        lines, new_scratch_path(spark, "typed"), new_scratch_path(spark, "quarantine")
    )
    return result.quarantined


def partition_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored trips partitioned by pickup date and list the partitions."""
    return layout.partition_trips_by_date(
        stored_trips(spark, data_dir), new_scratch_path(spark, "by-date")
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored trips by date, then merge in the deliveries after January 2025."""
    table = new_scratch_path(spark, "daily-summary")
    summaries.build_daily_summary(
        stored_trips(spark, data_dir), table, LAST_STORED_MONTH
    )
    summaries.refresh_daily_summary(raw_trips(spark, data_dir), table)
    return summaries.read_daily_summary(spark, table)


def trip_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of summary metrics over pickup date, hour and passenger count."""
    return summaries.trip_summary_cube(
        stored_trips(spark, data_dir), new_scratch_path(spark, "cube")
    )
