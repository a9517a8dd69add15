"""Maintain the report cube, which pre-aggregates trips by pickup date, hour and passenger count.

Trip data folders are immutable, so cube cells are stored per folder. Readers select only the cells of the table's live
folders, which keeps the aggregates consistent with the table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from cabstand.reports.report import build_report_cube
from cabstand.sources.tables import Table, create_table, find_table, open_table

_CUBE = "_cube"


class StaleCubeError(RuntimeError):
    """Raised when the table has folders that its cube does not cover yet."""


def refresh_cube(table: Table) -> DataFrame:
    """Incrementally refresh the cube, scanning only the folders it is missing, and return the result of `read_cube`.

    `table` may be unpublished, in which case the cube covers both it and the published version.
    """
    cube = create_table(
        table.spark,
        f"{table.location}/{_CUBE}",
        _cells_by_folder(table.emptied()).schema,
    )
    covered_folders = set(cube.notes.get("folders", []))
    pending = table.apart_from(covered_folders)
    if pending.folders:
        required_folders = sorted(
            covered_folders.intersection(
                open_table(table.spark, table.location).folders
            ).union(table.folders)
        )
        cube.noting(folders=required_folders).overwrite(
            _read_cells_in_folders(cube, required_folders).unionByName(
                _cells_by_folder(pending)
            )
        )
    return read_cube(table)


def read_cube(table: Table) -> DataFrame:
    """Read the stored cube cells for this table version, as input to `report_from_cube`, without scanning trips."""
    if not table.folders:
        return build_report_cube(table.read())
    cube = find_table(table.spark, f"{table.location}/{_CUBE}")
    if cube is None or table.apart_from(cube.notes.get("folders", [])).folders:
        raise StaleCubeError(
            f"{table.location} has changed since its cube was refreshed"
        )
    return _read_cells_in_folders(cube, table.folders).drop("folder")


def _cells_by_folder(table: Table) -> DataFrame:
    cells = build_report_cube(table.read(with_file=True), by=["file"])
    return cells.withColumn(
        "folder", regexp_extract("file", "([^/]+/[^/]+)/[^/]+$", 1)
    ).drop("file")


def _read_cells_in_folders(cube: Table, folders: Collection[str]) -> DataFrame:
    return cube.read().where(col("folder").isin(*folders))
