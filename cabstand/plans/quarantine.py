"""Quarantine records that a load would drop or reject, along with the reason, to prevent silent data loss."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, when

from cabstand.operators.cleaning import is_complete, is_missing, require_trip_columns
from cabstand.schema import RAW_COLUMNS
from cabstand.sources.csv_files import screened_lines
from cabstand.sources.folders import save_parquet


@dataclass(frozen=True)
class QuarantineResult:
    """The two outputs of a quarantine job, read back from storage. Every input row appears in exactly one."""

    passed: DataFrame
    quarantined: DataFrame


def find_incomplete_trips(raw: DataFrame) -> DataFrame:
    """Return the raw trips that cleaning drops, with `missing_columns` (comma-separated raw names) and `missing_count`."""
    require_trip_columns(raw)
    missing_flags = {name: is_missing(raw, name) for name in RAW_COLUMNS}
    return raw.where(~is_complete(raw, RAW_COLUMNS)).withColumns(
        {
            "missing_columns": concat_ws(
                ",", *(when(flag, name) for name, flag in missing_flags.items())
            ),
            "missing_count": sum(flag.cast("int") for flag in missing_flags.values()),
        }
    )


def quarantine_incomplete_trips(
    raw: DataFrame, passed_folder: str, quarantine_folder: str
) -> QuarantineResult:
    """Split raw trips into complete and incomplete rows, keeping all columns and overwriting both folders.

    Quarantined rows also include the columns added by `find_incomplete_trips`.
    """
    incomplete = find_incomplete_trips(raw)
    passed = save_parquet(raw.where(is_complete(raw, RAW_COLUMNS)), passed_folder)
    return QuarantineResult(passed, save_parquet(incomplete, quarantine_folder))


def quarantine_csv_lines(
    lines: DataFrame, passed_folder: str, quarantine_folder: str
) -> QuarantineResult:
    """Split CSV transfer lines into parsed rows and invalid lines with a rejection reason, overwriting both folders."""
    with screened_lines(lines) as (valid_rows, invalid_lines):
        return QuarantineResult(
            save_parquet(valid_rows, passed_folder),
            save_parquet(invalid_lines, quarantine_folder),
        )
