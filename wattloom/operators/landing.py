"""Build the Bronze layer: raw source fields, unmodified, plus ingestion time and source file metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattloom import schemas
from wattloom.functions.parsing import empty_to_null

DELIVERED_FIELDS = schemas.column_names(schemas.DELIVERED_READINGS)


def add_lineage(raw_readings: DataFrame, ingestion_time: Column) -> DataFrame:
    """Build Bronze rows from the four raw fields and ``source_file`` by adding the lineage columns."""
    return raw_readings.select(
        *DELIVERED_FIELDS,
        ingestion_time.alias("_ingestion_time"),
        ingestion_time.cast("date").alias("_ingestion_date"),
        col("source_file").alias("_source_file"),
    )


def arrivals_to_bronze(arrivals: DataFrame) -> DataFrame:
    """Convert readings that already have an ``ingestion_time`` to Bronze rows."""
    return add_lineage(
        arrivals.withColumnRenamed("reading_time", "timestamp"), col("ingestion_time")
    )


def nullify_empty_fields(bronze: DataFrame) -> DataFrame:
    """Replace empty strings in the raw fields with nulls, matching the CSV reader's behavior."""
    return bronze.withColumns(
        {name: empty_to_null(col(name)) for name in DELIVERED_FIELDS}
    )
