"""Run the streaming jobs by replaying stored readings in batches, restarting after each batch."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.operators.landing import add_lineage, arrivals_to_bronze
from wattloom.plans.lake import Lake
from wattloom.queries.anomalies import weekly_baseline
from wattloom.queries.layers import LOAD_TIME
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import create_scratch_folder
from wattloom.streaming.deviations import get_deviation_table, start_deviation_stream

# The column summed to get the control total of each streaming table.
CONTROL_COLUMNS = {
    "dedup_readings": "units_consumed",
    "hourly_consumption": "sum_kwh",
    "city_sliding_load": "load_kwh",
    "spike_alerts": "units_consumed",
    "outage_alerts": "readings",
    "reporting_sessions": "received_rows",
}
