"""Read and write CSV transfer files: one trip per line, six positional fields, no header."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from cabstand.functions.csv_fields import parse_field
from cabstand.operators.skew import lookup_join
from cabstand.schema import TRIP_VALUES_SCHEMA, VALUE_COLUMNS
from cabstand.sources.folders import get_overwrite_writer
from cabstand.workspace import staged

log = logging.getLogger(__name__)

WRONG_FIELD_COUNT = "field_count"


def export_trips_csv(trips: DataFrame, output_dir: str) -> int:
    """Overwrite `output_dir` with the six trip value columns as CSV and return the number of lines written.

    Timestamps keep their microseconds, which Spark's default format would truncate, and doubles round-trip exactly.
    """
    writer = get_overwrite_writer(trips.select(*VALUE_COLUMNS), output_dir).format(
        "csv"
    )
    writer.option("header", False).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).save()
    rows_written = trips.sparkSession.read.text(output_dir).count()
    log.info("%s: %d rows written", output_dir, rows_written)
    return rows_written


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with the declared schema, failing on any malformed line."""
    return spark.read.csv(path, TRIP_VALUES_SCHEMA, header=False, mode="FAILFAST")


@contextmanager
def numbered_lines(spark: SparkSession, source: str) -> Iterator[DataFrame]:
    """Yield the lines of a file, directory or glob as `line_no`, `source_file` and `line_text`, including blank lines.

    Lines are numbered from 1, ordered by file path and then position. Large files are still read in parallel: lines
    are counted per input split, and only the list of splits is sorted.
    """
    split_keys = ["source_file", "split_start"]
    scanned = spark.read.text(source).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    with staged(scanned) as lines:
        splits = lines.groupBy(*split_keys).agg(
            count("*").alias("lines"), F.max("position").alias("last_position")
        )
        offset = F.sum("lines").over(Window.orderBy(*split_keys)) - col("last_position")
        joined = lookup_join(
            lines,
            splits.select(*split_keys, offset.alias("shift")),
            split_keys,
            spread_by="position",
        )
        yield joined.select(
            (col("position") + col("shift")).alias("line_no"),
            "source_file",
            "line_text",
        )


def parse_lines(lines: DataFrame, allow_infinite: bool = False) -> DataFrame:
    """Parse each line into `line_no`, `source_file`, the six typed value columns, `reason` and `line_text`.

    `reason` is null for a valid line, 'field_count' if the line does not contain exactly five commas, and otherwise
    the name of the first malformed field. Empty fields parse as null. Only invalid lines retain `line_text`.
    """
    tokenized = lines.withColumn(
        "fields", split("line_text", ",", len(TRIP_VALUES_SCHEMA) + 1)
    )
    tokens = {
        name: get("fields", position) for position, name in enumerate(VALUE_COLUMNS)
    }
    parsed = tokenized.withColumns(
        {
            f.name: parse_field(tokens[f.name], f.dataType, allow_infinite)
            for f in TRIP_VALUES_SCHEMA
        }
    )
    reason = when(size("fields") != len(TRIP_VALUES_SCHEMA), WRONG_FIELD_COUNT)
    for name, token in tokens.items():
        reason = reason.when(col(name).isNull() & (token != ""), name)
    return parsed.withColumn("reason", reason).select(
        "line_no",
        "source_file",
        *VALUE_COLUMNS,
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
    )


@contextmanager
def screened_lines(
    lines: DataFrame, allow_infinite: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse each line once and yield valid lines as typed rows and rejected lines as raw text with a reason."""
    with staged(parse_lines(lines, allow_infinite)) as parsed:
        valid = parsed.where(col("reason").isNull()).select(
            "line_no", "source_file", *VALUE_COLUMNS
        )
        rejected = parsed.where(col("reason").isNotNull()).select(
            "line_no", "source_file", "line_text", "reason"
        )
        yield valid, rejected
