"""Read and validate monthly Parquet files of raw trips."""

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    last_day,
    lit,
    regexp_extract,
    row_number,
    shiftleft,
)

from cabstand.filesystem import is_file
from cabstand.operators.cleaning import require_trip_columns
from cabstand.operators.skew import lookup_join
from cabstand.schema import RAW_COLUMNS
from cabstand.sources.absent_columns import has_sentinel, with_sentinel_defaults

FILE_PATH = "_file"

_ROW_INDEX_BITS = 36


def read_raw_trips(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet file, directory or glob using `read_with_lineage`. Raise if any file is missing a trip column."""
    raw = read_with_lineage(spark, source)
    validate_file_columns(raw, source)
    return raw.drop(FILE_PATH)


def read_with_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Read raw trips and add `FILE_PATH`. The schema is inferred from one file, which must have the trip columns.

    Missing lineage columns are derived from file metadata: `source_file` is the file name, `file_month` is the
    yyyy-MM in that name, and `record_no` is the load order, by file path and then row index.
    """
    raw = spark.read.parquet(source)
    require_trip_columns(raw, source)
    file_name = col("_metadata.file_name")
    lineage = {
        FILE_PATH: col("_metadata.file_path"),
        "source_file": file_name,
        "file_month": regexp_extract(
            file_name, r"(?<![0-9a-f])\d{4}-\d\d(?![0-9a-f])", 0
        ).try_cast("date"),
    }
    raw = raw.select(
        "*",
        *(expr.alias(name) for name, expr in lineage.items() if name not in raw.columns)
    )
    return raw if "record_no" in raw.columns else _with_record_no(raw)


def validate_file_columns(raw: DataFrame, source: str) -> None:
    """Raise if any file in `source` lacks a trip column. Only files flagged by a distributed scan are reopened."""
    spark = raw.sparkSession
    if is_file(spark, source):
        return
    with_sentinels = spark.read.schema(
        with_sentinel_defaults(raw.schema, RAW_COLUMNS)
    ).parquet(source)
    flagged_files = (
        with_sentinels.where(has_sentinel(raw.schema, RAW_COLUMNS))
        .select("_metadata.file_path")
        .distinct()
    )
    for (file_path,) in flagged_files.toLocalIterator():
        require_trip_columns(spark.read.parquet(unquote(file_path)), unquote(file_path))


def delivery_months(raw: DataFrame, after: dt.date | None = None) -> list[dt.date]:
    """Return the sorted distinct `file_month` values, optionally limited to calendar months later than `after`."""
    distinct_months = raw.select("file_month").distinct()
    if after is not None:
        distinct_months = distinct_months.where(
            col("file_month").isNull() | (col("file_month") > last_day(lit(after)))
        )
    months = [row.file_month for row in distinct_months.collect()]
    if None in months:
        raise ValueError(
            "some trips have no file_month; name their files with the delivery month as yyyy-MM"
        )
    return sorted(months)


def _with_record_no(raw: DataFrame) -> DataFrame:
    indexed = raw.withColumn("_row", col("_metadata.row_index"))
    file_no = row_number().over(Window.orderBy(FILE_PATH)).cast("long") - 1
    files = indexed.select(FILE_PATH).distinct().withColumn("_file_no", file_no)
    record_no = shiftleft("_file_no", _ROW_INDEX_BITS) + col("_row") + 1
    return lookup_join(indexed, files, [FILE_PATH], spread_by="_row").select(
        record_no.alias("record_no"), *raw.columns
    )
