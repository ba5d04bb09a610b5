"""Directory layout of the data lake."""

from pyspark.sql import SparkSession

from wattloom.plans.bronze import Bronze
from wattloom.plans.forecasts import get_forecast_table
from wattloom.plans.gold import get_gold_tables
from wattloom.plans.silver import SilverTable
from wattloom.sources.journal import Journal
from wattloom.sources.tables import DEFAULT_FORMAT


class Lake:
    """The Bronze, Silver and Gold tables and CSV reports under one root path. All tables use the same format."""

    def __init__(
        self, spark: SparkSession, root: str, table_format: str = DEFAULT_FORMAT
    ) -> None:
        self.spark = spark
        self.root = root
        self.bronze = Bronze(spark, f"{root}/bronze", table_format)
        self.silver = SilverTable(spark, f"{root}/silver", table_format)
        self.gold = get_gold_tables(spark, f"{root}/gold", table_format)
        self.forecast = get_forecast_table(spark, f"{root}/gold", table_format)
        self.reports = f"{root}/reports"
        self.journal = Journal(spark, f"{root}/_journal")
