"""A supplier's raw tables, stored as Parquet in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.operators.households import parse_households
from wattloom.operators.landing import arrivals_to_bronze
from wattloom.operators.sizing import read_in_small_splits

TABLE_SCHEMAS = {
    "meter_readings": schemas.ARRIVALS,
    "late_readings": schemas.ARRIVALS,
    "reading_file_lines": schemas.FILE_LINES,
    "household_info": schemas.DELIVERED_HOUSEHOLDS,
    "household_updates": schemas.HOUSEHOLD_UPDATES,
    "anomaly_labels": schemas.LABELS,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables of the built-in queries, stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of the raw tables in :data:`TABLE_SCHEMAS`."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def readings(self) -> DataFrame:
        """Return all readings ingested so far, as Bronze rows."""
        return self._arrivals("meter_readings")

    def late_readings(self) -> DataFrame:
        """Return the late-arriving batch that has not been merged yet, as Bronze rows."""
        return self._arrivals("late_readings")

    def all_readings(self) -> DataFrame:
        """Return the union of the ingested and late-arriving readings, as Bronze rows."""
        return self.readings().unionByName(self.late_readings())

    def households(self) -> DataFrame:
        """Return the household dimension with typed columns."""
        return parse_households(self.table("household_info"))

    def _arrivals(self, name: str) -> DataFrame:
        arrivals_df = read_in_small_splits(
            self.spark, lambda session: Dataset(session, self.folder).table(name)
        )
        return arrivals_to_bronze(arrivals_df)
