"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from cabstand.filesystem import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    A single-machine session that names none gets a temporary folder for the life of the process. A cluster that
    names none is an error, since a machine-local folder would scatter the files over its executors.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cabstand-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder. Intended for aggregates that are read several times."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet files and yield a DataFrame that is valid only inside the `with` block.

    Prefer this to `materialize` for results that scale with trip volume, since Parquet is compressed and columnar.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        fs, path = get_fs_and_path(spark, staging_dir)
        fs.delete(path, True)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, reading it starts no Python workers."""
    records = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.range(1, numPartitions=1).select(inline(records))
