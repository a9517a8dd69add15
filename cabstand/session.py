"""Build a Spark session tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cabstand.workspace import runs_on_one_machine

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the planning time of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("cabstand").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if runs_on_one_machine(spark):
        spark_conf = spark.sparkContext.getConf()
        for key, value in _single_machine_settings(
            spark.sparkContext.defaultParallelism
        ).items():
            if not spark_conf.contains(key):
                spark.conf.set(key, value)
    return spark


def _single_machine_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Opening files and listing directories on a local disk is far faster than Spark's defaults assume.
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
