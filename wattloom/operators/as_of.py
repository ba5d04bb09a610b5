"""An as-of join partitioned by key and day to limit data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, isnull, last, max_by, to_date

from wattloom.functions.frames import previous_non_null, cumulative_frame
from wattloom.sources.scratch import materialize


def as_of_join(
    df: DataFrame, changes: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add to each row the value of its key's latest change at or before its ``timestamp``, or null if there is none.

    Values are first forward-filled within each day. Only each day's closing value enters the per-key window, which
    carries it forward to later days.

    Args:
        df: DataFrame with at most a few rows per key and timestamp.
        changes: DataFrame with the key, a ``timestamp`` that is unique per key, and a non-null value.
        key_col: Name of the join key column.
        value_col: Name of the value column.
    """
    changes_first_window = Window.partitionBy(key_col, "day").orderBy(
        "timestamp", "asks"
    )
    merged = materialize(
        df.unionByName(
            changes.select(key_col, "timestamp", value_col), allowMissingColumns=True
        )
        .withColumns({"asks": isnull(value_col), "day": to_date("timestamp")})
        .withColumn(
            value_col,
            last(value_col, ignorenulls=True).over(
                cumulative_frame(changes_first_window)
            ),
        )
    )
    opening_values = (
        merged.groupBy(key_col, "day")
        .agg(max_by(value_col, "timestamp").alias("closing"))
        .select(
            key_col,
            "day",
            previous_non_null(
                "closing", Window.partitionBy(key_col).orderBy("day")
            ).alias("opening"),
        )
    )
    joined = merged.filter("asks").join(opening_values, [key_col, "day"])
    return joined.select(*df.columns, coalesce(value_col, "opening").alias(value_col))
