"""Detect streaming readings that deviate from each meter's stored weekly baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from wattloom.operators.baselines import find_baseline_deviations
from wattloom.operators.cleaning import READING_KEY, parse_readings
from wattloom.sources.tables import DEFAULT_FORMAT
from wattloom.streaming.sinks import LiveRows, resumable_writer

DEVIATIONS_SCHEMA = "meter_id string, timestamp timestamp_ntz, units_consumed double, expected_value double, z_score double"


def get_deviation_table(
    spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
) -> LiveRows:
    """Return the deviations table, partitioned by reading date."""
    return LiveRows(spark, path, DEVIATIONS_SCHEMA, "timestamp", table_format)


def start_deviation_stream(
    bronze_stream: DataFrame,
    baseline_df: DataFrame,
    table: LiveRows,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each distinct deviating reading in a Bronze stream to ``table`` exactly once.

    Duplicates can arrive arbitrarily late, so each micro-batch is deduplicated with an anti-join against the table's
    partitions for the same days. This keeps the query stateless and makes batch replays idempotent.
    """

    def append_new_deviations(batch_df: DataFrame, _: int) -> None:
        deviations_df = find_baseline_deviations(batch_df, baseline_df).persist()
        try:
            if days := [
                str(day)
                for (day,) in deviations_df.select(to_date("timestamp"))
                .distinct()
                .collect()
            ]:
                table.append(
                    deviations_df.join(
                        table.read_partitions(days),
                        [*READING_KEY, "units_consumed"],
                        "left_anti",
                    )
                )
        finally:
            deviations_df.unpersist()

    return (
        resumable_writer(
            parse_readings(bronze_stream), checkpoint_dir, trigger_interval
        )
        .foreachBatch(append_new_deviations)
        .start()
    )
