"""Builders for small test inputs and helpers for order-insensitive result comparison."""

import contextlib
import datetime as dt
import io
import math
import os
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us")
_REAL = pa.float64()
_TEXT = pa.string()
_VALUE_TYPES = {
    "pickup_datetime": _TIME,
    "dropoff_datetime": _TIME,
    "passenger_count": pa.int32(),
    "trip_distance": _REAL,
    "fare_amount": _REAL,
    "total_amount": _REAL,
}
_CHARGE_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "surcharge_amount",
)
DATASET_SCHEMAS = {
    "stored_trips": {"id": pa.int64(), **_VALUE_TYPES},
    "raw_trips": {
        "record_no": pa.int64(),
        "source_file": _TEXT,
        "file_month": pa.date32(),
        "fleet_code": pa.int32(),
        "tpep_pickup_datetime": _TIME,
        "tpep_dropoff_datetime": _TIME,
        "passenger_count": _REAL,
        "trip_distance": _REAL,
        "rate_code": pa.int32(),
        "pickup_zone_id": pa.int64(),
        "dropoff_zone_id": pa.int64(),
        **dict.fromkeys(_CHARGE_COLUMNS, _REAL),
        "total_amount": _REAL,
    },
    "archive_trips": {
        "record_no": pa.int64(),
        "source_file": _TEXT,
        "total_amount": pa.decimal128(10, 2),
        "fare_amount": pa.decimal128(10, 2),
        "trip_distance": pa.float32(),
        "passenger_count": pa.int16(),
        "tpep_dropoff_datetime": _TIME,
        "tpep_pickup_datetime": _TIME,
    },
    "trip_csv_lines": {"line_no": pa.int64(), "source_file": _TEXT, "line_text": _TEXT},
    "trip_amendments": {
        "amendment_id": pa.int64(),
        "trip_id": pa.int64(),
        "amended_at": _TIME,
        "withdrawn": pa.bool_(),
        **_VALUE_TYPES,
    },
    "filter_requests": {
        "request_id": pa.int64(),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
        "max_distance": pa.int32(),
        "max_fare": pa.int32(),
    },
    "city_zones": {"zone_id": pa.int64(), "zone_name": _TEXT, "district": _TEXT},
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


class Stage(NamedTuple):
    """Scan and shuffle metrics for one Spark stage."""

    rows_scanned: int
    rows_shuffled: int
    bytes_shuffled: int

    @classmethod
    def of(cls, info: dict) -> "Stage":
        metrics = {
            entry["Name"].removeprefix("internal.metrics."): entry["Value"]
            for entry in info["Accumulables"]
        }
        has_file_scan = any(rdd["Name"] == "FileScanRDD" for rdd in info["RDD Info"])
        metric_names = (
            "input.recordsRead",
            "shuffle.write.recordsWritten",
            "shuffle.write.bytesWritten",
        )
        records_read, *shuffle_metrics = (metrics.get(name, 0) for name in metric_names)
        return cls(records_read * has_file_scan, *shuffle_metrics)


def dataset_folder(scale: str) -> str:
    """Return the generated dataset directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def moment(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def values(
    pickup="2025-01-10 08:00",
    minutes=10.0,
    passengers=1,
    miles=2.0,
    fare=12.0,
    total=15.0,
) -> dict:
    """Build the six value columns of a typical trip, with optional overrides."""
    start = moment(pickup) if isinstance(pickup, str) else pickup
    end = (
        None
        if minutes is None
        else (start or moment("2025-01-10")) + dt.timedelta(minutes=minutes)
    )
    return dict(zip(_VALUE_TYPES, (start, end, passengers, miles, fare, total)))


def stored(trip_id: int, *args, **changes) -> dict:
    return {"id": trip_id, **values(*args, **changes)}


def raw(
    record_no: int, *args, month="2025-01", file=None, route=(1, 2), **changes
) -> dict:
    column_overrides = {
        name: changes.pop(name)
        for name in list(changes)
        if name in DATASET_SCHEMAS["raw_trips"]
    }
    trip = values(*args, **changes)
    return {
        "record_no": record_no,
        "source_file": file or f"trips_{month}.parquet",
        "file_month": day(f"{month}-01"),
        "tpep_pickup_datetime": trip.pop("pickup_datetime"),
        "tpep_dropoff_datetime": trip.pop("dropoff_datetime"),
        "pickup_zone_id": route[0],
        "dropoff_zone_id": route[1],
        **trip,
        **column_overrides,
    }


def make_amendment(
    amendment_id: int, trip_id: int, at: str, withdrawn=False, **changes
) -> dict:
    trip = {} if withdrawn else values(**changes)
    return {
        "amendment_id": amendment_id,
        "trip_id": trip_id,
        "amended_at": moment(at),
        "withdrawn": withdrawn,
        **trip,
    }


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema of dataset `name` from dicts or tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(DATASET_SCHEMAS[name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(DATASET_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows) -> DataFrame:
    arrow_table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_datasets(folder: Path, **datasets) -> str:
    """Write each dataset to `folder` as Parquet and return the path. Omitted datasets are written empty."""
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, datasets.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def finite_values(numbers) -> np.ndarray:
    numbers = np.asarray(numbers, dtype=float)
    return numbers[np.isfinite(numbers)]


def scatter_points(trips: pd.DataFrame) -> pd.DataFrame:
    within_caps = trips.trip_distance.between(
        0, 30, "right"
    ) & trips.fare_amount.between(0, 150, "right")
    return trips[trips.pickup_datetime.notna() & within_caps]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in `data_dir`."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            # Load the full table, because DuckDB's predicate pushdown on Parquet statistics ignores NaN.
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and doubles may differ by a relative `tolerance`."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_tuples(expected),
        key=_sort_key,
    )
    for row, other in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, other, strict=True)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def _sort_key(row: tuple) -> tuple:
    def value_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, value)

    return tuple(map(value_key, row))


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
