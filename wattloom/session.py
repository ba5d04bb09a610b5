"""SparkSession setup for the CLI. The library itself works with any session passed to it."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

from wattloom.operators.series import DEFAULT_HOT_METER_ROWS

# The SQL extension and catalog required to read and write Delta Lake tables.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return Spark settings for local mode, where files are cheap to open and query planning is a large part of a job.

    Local tasks are short, so the heap starts at full size, memory pages are small, and each task writes one shuffle file
    rather than one per reducer.
    """
    jvm_options = f"-Xms{memory} -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            f"{jvm_options} -XX:+UseTransparentHugePages"
            if sys.platform == "linux"
            else jvm_options
        ),
        "spark.buffer.pageSize": "4m",
        "spark.shuffle.sort.bypassMergeThreshold": str(cores),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.sql.windowExec.buffer.in.memory.threshold": str(DEFAULT_HOT_METER_ROWS),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    settings: Mapping[str, str] | None = None, table_format: str = "parquet"
) -> SparkSession:
    """Get or create a SparkSession. Options not set in ``settings`` come from ``spark-submit``."""
    format_settings = DELTA_SETTINGS if table_format == "delta" else {}
    return (
        SparkSession.builder.appName("wattloom")
        .config(map={**format_settings, **(settings or {})})
        .getOrCreate()
    )
