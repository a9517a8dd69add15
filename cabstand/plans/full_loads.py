"""Full loads that overwrite the trips table and assign ids starting at 1."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, min_by, struct

from cabstand.operators.cleaning import clean_trips, is_complete
from cabstand.operators.filters import DEFAULT_FILTER, TripFilter
from cabstand.operators.numbering import (
    assign_trip_ids,
    build_key_bitmaps,
    assign_trip_ids_with_count,
)
from cabstand.operators.skew import lookup_join
from cabstand.reports.report import TripReport, trip_report
from cabstand.schema import RAW_COLUMNS, SOURCE_FILE
from cabstand.sources.csv_files import numbered_lines, screened_lines
from cabstand.sources.raw_files import (
    FILE_PATH,
    delivery_months,
    read_with_lineage,
    validate_file_columns,
)
from cabstand.sources.tables import save_table
from cabstand.sources.trips_table import (
    LoadCounts,
    RowCountError,
    create_trips_table,
    replace_trips,
    reset_table,
    scan_trips,
)
from cabstand.workspace import materialize


@dataclass(frozen=True)
class BulkLoadResult:
    """Result of a CSV load: row counts and the `summarize_rejected_files` output, read back from its table."""

    counts: LoadCounts
    rejected_files: DataFrame


def load_trips(spark: SparkSession, source: str, table: str) -> LoadCounts:
    """Overwrite the table with the cleaned trips from a raw Parquet file, folder or glob."""
    return load_mixed_layouts(spark, [source], table)


def reload_trips(raw: DataFrame, table: str, month: dt.date) -> LoadCounts:
    """Overwrite the table with the cleaned trips from one delivery month, regardless of pickup date."""
    delivery = raw.where(col("file_month") == month.replace(day=1))
    trips, rows_ready = assign_trip_ids_with_count(
        clean_trips(delivery, keep=["record_no"])
    )
    return replace_trips(
        trips, table, rows_ready, loaded_months=_known_months(delivery)
    )


def load_mixed_layouts(
    spark: SparkSession, sources: Sequence[str], table: str
) -> LoadCounts:
    """Overwrite the table with trips from multiple sources, in the order given.

    Each source is read with its own schema and unioned by name, so column order and numeric types may differ.
    Each is scanned twice: once to count, validate and assign ids to its trips, and once to write them.
    """
    source_dfs = []
    loaded_months = set()
    rows_ready = 0
    for source in sources:
        raw = read_with_lineage(spark, source)
        bitmaps = materialize(
            build_key_bitmaps(
                raw,
                "record_no",
                is_complete(raw, RAW_COLUMNS),
                [FILE_PATH, "file_month"],
            )
        )
        counts_by_file = bitmaps.groupBy(FILE_PATH, "file_month").agg(
            F.sum("rows").alias("rows")
        )
        row_count, min_file_rows, source_months = counts_by_file.agg(
            F.sum("rows"), F.min("rows"), collect_set("file_month")
        ).first()
        # A file with a missing column has no complete trips, so schema validation can usually be skipped.
        if min_file_rows == 0:
            validate_file_columns(raw, source)
        source_dfs.append(
            assign_trip_ids(
                clean_trips(raw, keep=["record_no"]), after=rows_ready, bitmaps=bitmaps
            )
        )
        loaded_months.update(month.isoformat() for month in source_months)
        rows_ready += row_count or 0
    return replace_trips(
        reduce(DataFrame.unionByName, source_dfs),
        table,
        rows_ready,
        loaded_months=sorted(loaded_months),
    )


def load_and_report(
    spark: SparkSession, source: str, table: str, chosen: TripFilter = DEFAULT_FILTER
) -> tuple[LoadCounts, TripReport]:
    """Load `source`, then build a report from the written table. A failed load raises before the report is built."""
    counts = load_trips(spark, source, table)
    return counts, trip_report(scan_trips(spark, table), chosen)


def load_row_counts(raw: DataFrame, table: str) -> DataFrame:
    """Load trips with `source_file` lineage and return a per-file row count audit.

    The audit reports the rows read, dropped, ready and loaded, plus the first and last id for each source file.
    The load is published only if the row counts reconcile for every file.
    """
    target = reset_table(
        create_trips_table(raw.sparkSession, table, lineage=[SOURCE_FILE])
    )
    if SOURCE_FILE.name not in target.schema.names:
        raise ValueError(
            f"{target.location} was created without the source_file column that the audit needs"
        )
    is_complete_row = is_complete(raw, RAW_COLUMNS)
    source_counts = materialize(
        raw.groupBy("source_file").agg(
            count("*").alias("rows_read"),
            count_if(~is_complete_row).alias("rows_dropped"),
            count_if(is_complete_row).alias("rows_ready"),
        )
    )
    trips = assign_trip_ids(
        clean_trips(raw, keep=["record_no", "source_file"]), keep=["source_file"]
    )
    draft = target.draft(trips)
    loaded_counts = (
        draft.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_loaded"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    audit = materialize(
        source_counts.join(loaded_counts, "source_file", "full").fillna(
            0, ["rows_ready", "rows_loaded"]
        )
    )
    mismatch_count, max_id = audit.agg(
        count_if(col("rows_loaded") != col("rows_ready")), F.max("last_id")
    ).first()
    if mismatch_count:
        raise RowCountError(
            f"rows loaded differ from rows ready for {mismatch_count:,} files"
        )
    target.noting(last_id=max_id or 0, loaded_months=_known_months(raw)).publish(draft)
    return audit


def bulk_load_csv(spark: SparkSession, source: str, table: str) -> BulkLoadResult:
    """Load a CSV file, folder or glob using `bulk_load_lines`."""
    with numbered_lines(spark, source) as lines:
        return bulk_load_lines(lines, table)


def bulk_load_lines(lines: DataFrame, table: str) -> BulkLoadResult:
    """Overwrite the table with rows from the valid CSV transfer files. A file with any invalid line is rejected.

    Infinite measures are accepted so that every export can be reloaded.
    The `<table>_rejected` table is overwritten with the rejected files and the first invalid line of each.
    """
    with screened_lines(lines, allow_infinite=True) as (valid_rows, invalid_lines):
        rejected_files = save_table(
            summarize_rejected_files(invalid_lines), f"{table.rstrip('/')}_rejected"
        )
        rejected_names = rejected_files.select("source_file")
        accepted_rows = lookup_join(
            valid_rows,
            rejected_names,
            rejected_names.columns,
            spread_by="line_no",
            how="left_anti",
        )
        trips, rows_ready = assign_trip_ids_with_count(accepted_rows, "line_no")
        return BulkLoadResult(replace_trips(trips, table, rows_ready), rejected_files)


def summarize_rejected_files(invalid_lines: DataFrame) -> DataFrame:
    """Return each rejected file's invalid line count and its first invalid line's `line_no`, `reason` and `line_text`."""
    first_error = min_by(struct("line_no", "reason", "line_text"), "line_no")
    summary = invalid_lines.groupBy("source_file").agg(
        count("*").alias("bad_lines"), first_error.alias("first")
    )
    return summary.select("source_file", "bad_lines", "first.*")


def _known_months(raw: DataFrame) -> list[str]:
    """Return the non-null delivery months to record with a load, so that later appends skip them."""
    return [
        month.isoformat()
        for month in delivery_months(raw.where(col("file_month").isNotNull()))
    ]
