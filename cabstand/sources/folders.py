"""Helpers for writing output directories and controlling their file layout."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, try_element_at
from pyspark.sql.types import LongType

from cabstand.filesystem import list_names, get_fs_and_path
from cabstand.functions.numbers import constant
from cabstand.schema import DATE_PARTITION_COLUMN

# Prefixes of the files and directories left by a completed or interrupted Spark write.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    f"{DATE_PARTITION_COLUMN}=",
)

# About 100 MB of Parquet.
ROWS_PER_FILE = 5_000_000
FILE_KEY = (DATE_PARTITION_COLUMN, "_file")

_RUN_BITS = 16
_SALTS = 16


def get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites `folder`. Raise if it contains unrelated files or the input files of `rows`."""
    fs, path = get_fs_and_path(rows.sparkSession, folder)
    target = _strip_scheme(fs.makeQualified(path).toUri().toString()).rstrip("/")
    names = list_names(rows.sparkSession, folder)
    if names and any(
        f"{_strip_scheme(file)}/".startswith(f"{target}/") for file in rows.inputFiles()
    ):
        raise FileExistsError(
            f"refusing to overwrite {folder}: the rows are read from it"
        )
    for name in names:
        if not name.startswith(_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"refusing to overwrite {folder}: {name} is not part of an earlier output"
            )
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", folder)
    )


def save_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `rows` as Parquet and return a DataFrame over the written files."""
    get_overwrite_writer(rows, folder).format("parquet").save()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def arrange_for_folders(rows: DataFrame, name: str, folder: Column) -> DataFrame:
    """Add the partition column `name` and rebalance for writing, sorting each file by the first column.

    Skewed partitions are salted, by large contiguous ranges of the first column if it is an id. Rebalancing then splits
    large shuffle partitions and coalesces small ones, so each output partition's file count scales with its size.
    """
    first_field = rows.schema[0]
    salt_key = (
        shiftright(first_field.name, _RUN_BITS)
        if first_field.dataType == LongType()
        else F.hash(first_field.name)
    )
    salted = rows.withColumns({name: folder, "_salt": pmod(salt_key, lit(_SALTS))})
    return (
        salted.hint("rebalance", name, "_salt")
        .drop("_salt")
        .sortWithinPartitions(name, first_field.name)
    )


def deal_into_files(
    trips: DataFrame, rows_per_date: Mapping[str | None, int]
) -> DataFrame:
    """Repartition trips by `FILE_KEY`, limiting each date to the number of files its row count requires.

    Unlike rebalancing, this always co-locates rows with the same date and id, so a window over them needs no shuffle.
    """
    files_per_date = {
        day or "": math.ceil(count / ROWS_PER_FILE)
        for day, count in rows_per_date.items()
        if count > ROWS_PER_FILE
    }
    date_key = coalesce(col(DATE_PARTITION_COLUMN).cast("string"), lit(""))
    num_files = coalesce(
        try_element_at(constant(files_per_date, "map<string,int>"), date_key), lit(1)
    )
    return trips.withColumn(
        "_file", pmod(F.hash(shiftright("id", _RUN_BITS)), num_files)
    ).repartition(*FILE_KEY)


def _strip_scheme(uri: str) -> str:
    return "/" + uri.partition(":")[2].lstrip("/")
