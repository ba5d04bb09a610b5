"""Window expressions that take constant time per row.

Spark re-aggregates a sliding or forward-looking frame for every row, which is quadratic for a meter
that reports every second. Expanding frames and offset functions are evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    last,
    lit,
    pmod,
    shiftright,
    when,
)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame that is evaluated in the same pass as the other frames of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(value, ignorenulls=True).over(preceding_frame(window))


def next_non_null(column_name: str, window: WindowSpec) -> Column:
    """Return the first non-null value of a column after the current row."""
    return expr(f"lead(`{column_name}`) IGNORE NULLS").over(window)


def with_trailing_totals(
    df: DataFrame, value: Column, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Add ``trailing_sum`` and ``trailing_rows`` per key over the preceding ``window_seconds``, excluding the current row.

    ``second`` must be unique per key, and ``block`` must be ``floor(second / window_seconds)``. The trailing window
    then consists of a prefix of the current block and a suffix of the previous block. Both are running totals, with
    the suffix computed in reverse order over pairs of adjacent blocks. No subtraction is involved, so large values
    outside the window cannot cause a loss of precision.
    """
    block, zero = col("block"), lit(0)
    prefix_window = preceding_frame(Window.partitionBy(*keys, block).orderBy("second"))
    df = df.withColumns(
        {
            "trailing_sum": F.sum(value).over(prefix_window),
            "trailing_rows": count("*").over(prefix_window),
        }
    )
    for shift in (0, 1):
        is_later_block = pmod(block + shift, 2) == 1
        suffix_window = cumulative_frame(
            Window.partitionBy(*keys, "pair").orderBy(desc("phase"), block)
        )
        suffix_aggs = {
            "trailing_sum": F.sum(when(~is_later_block, value)),
            "trailing_rows": count_if(~is_later_block),
        }
        df = df.withColumns(
            {
                "pair": shiftright(block + shift, 1),
                "phase": pmod("second", window_seconds),
            }
        ).withColumns(
            {
                name: coalesce(name, zero)
                + coalesce(when(is_later_block, agg_expr.over(suffix_window)), zero)
                for name, agg_expr in suffix_aggs.items()
            }
        )
    return df.drop("pair", "phase")
