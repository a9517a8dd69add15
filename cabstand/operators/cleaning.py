"""Clean raw trip records and cast them to the table schema.

Cleaning drops only rows with missing values. Duplicates, refunds, zero-passenger trips and out-of-range dates are kept
because totals must reconcile with the meter data; `cabstand.quality` reports on them.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import DoubleType, FloatType

from cabstand.functions.numbers import truncate_to_int
from cabstand.schema import (
    RAW_COLUMNS,
    RAW_COLUMN_MAPPING,
    TRIP_VALUES_SCHEMA,
    VALUE_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when raw trip data is missing a required column."""


def require_trip_columns(raw: DataFrame, source_name: str = "the raw trips") -> None:
    """Raise `MissingColumnsError` unless all six raw trip columns are present."""
    missing_columns = [name for name in RAW_COLUMNS if name not in raw.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"missing from {source_name}: {', '.join(missing_columns)}"
        )


def is_missing(df: DataFrame, column: str) -> Column:
    """True where `column` is null or NaN."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return col(column).isNull() | isnan(column)
    return col(column).isNull()


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """True where none of `columns` is null or NaN."""
    return reduce(operator.and_, (~is_missing(df, name) for name in columns))


def select_trip_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, followed by the six trip columns in table order."""
    require_trip_columns(raw)
    return raw.select(*keep, *RAW_COLUMNS)


def rename_trip_columns(raw: DataFrame) -> DataFrame:
    """Rename the two timestamp columns to match the table schema."""
    return raw.withColumnsRenamed(
        {raw_name: name for name, raw_name in RAW_COLUMN_MAPPING.items()}
    )


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any of the six trip columns. Infinite values are kept."""
    return trips.where(is_complete(trips, VALUE_COLUMNS))


def cast_trip_columns(trips: DataFrame) -> DataFrame:
    """Cast the six trip columns to their table types. Passenger counts are truncated and fail on 32-bit overflow."""
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in TRIP_VALUES_SCHEMA
    }
    casts["passenger_count"] = truncate_to_int(
        col("passenger_count"), "passenger_count"
    )
    return trips.withColumns(casts)


def complete_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the trip columns and drop incomplete rows, without casting."""
    return drop_incomplete_trips(rename_trip_columns(select_trip_columns(raw, keep)))


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return complete trips conformed to the table schema, with the `keep` columns first."""
    return cast_trip_columns(complete_trips(raw, keep))
