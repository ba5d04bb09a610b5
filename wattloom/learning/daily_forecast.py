"""A next-day consumption forecast model shared by all meters.

Daily totals are normalized by the meter's median over the previous week (``level``). This lets one model
cover households of any size and makes the forecast robust to outages and spikes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    date_add,
    forall,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wattloom.functions.clock import is_weekend
from wattloom.functions.vectors import array_median, array_sum
from wattloom.learning.linear import LinearModel, fit_least_squares

LAGS = range(1, 8)
SAME_WEEKDAY_LAGS = (7, 14, 21, 28)
FEATURES = [*(f"lag_{days}" for days in LAGS), "same_weekday", "four_weeks", "weekend"]

# Larger relative changes are treated as faults: features are clipped to this limit and such days are excluded from training.
MAX_RELATIVE_CHANGE = 0.5


def add_forecast_dates(totals_df: DataFrame) -> DataFrame:
    """Add a row with a null total for each missing date that directly follows a daily total, so it can be forecast."""
    next_date = lead("date").over(Window.partitionBy("meter_id").orderBy("date"))
    current_day = struct("date", "total_kwh")
    next_day = struct(date_add("date", 1).alias("date"), lit(None).alias("total_kwh"))
    days = when(col("next_date") == next_day.date, array(current_day)).otherwise(
        array(current_day, next_day)
    )
    return totals_df.withColumn("next_date", next_date).select("meter_id", inline(days))


def build_forecast_examples(totals_df: DataFrame) -> DataFrame:
    """Build one example per meter and date with totals for the previous seven days. Features use only earlier days."""
    meter_window = Window.partitionBy("meter_id").orderBy("day")
    total = col("total_kwh")
    same_weekday_totals = [
        F.max(total).over(meter_window.rangeBetween(-days, -days))
        for days in SAME_WEEKDAY_LAGS
    ]
    history_df = (
        totals_df.withColumn("day", unix_date("date"))
        .select(
            "meter_id",
            col("date").alias("forecast_date"),
            total.alias("actual_kwh"),
            (col("day") - lag("day", len(LAGS)).over(meter_window)).alias(
                "days_spanned"
            ),
            array(*(lag(total, days).over(meter_window) for days in LAGS)).alias(
                "week"
            ),
            array(*same_weekday_totals).alias("weekdays"),
            collect_list(total)
            .over(meter_window.rangeBetween(-max(SAME_WEEKDAY_LAGS), -1))
            .alias("month"),
        )
        .filter(
            (col("days_spanned") == len(LAGS))
            & forall("week", lambda daily_total: daily_total.isNotNull())
        )
        .withColumn("level", array_median(col("week")))
    )
    return history_df.select(
        "meter_id",
        "forecast_date",
        "actual_kwh",
        (array_sum(col("week")) / len(LAGS)).alias("baseline_kwh"),
        "level",
        *(
            _clipped_relative_change(col("week")[days - 1]).alias(f"lag_{days}")
            for days in LAGS
        ),
        _clipped_relative_change(array_median(array_compact("weekdays"))).alias(
            "same_weekday"
        ),
        _clipped_relative_change(array_median(col("month"))).alias("four_weeks"),
        is_weekend(col("forecast_date")).cast("double").alias("weekend"),
    )


def train(examples_df: DataFrame) -> LinearModel:
    """Fit a regression for the daily total's relative change from ``level``. With no examples it forecasts ``level``."""
    relative_change = _relative_change(col("actual_kwh"))
    return fit_least_squares(
        examples_df.filter(F.abs(relative_change) < MAX_RELATIVE_CHANGE),
        FEATURES,
        relative_change,
    )


def predict(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the forecast with the actual total and the seven-day moving average baseline."""
    forecast = greatest(col("level") * (1 + model.score()), lit(0.0))
    return examples_df.select(
        "meter_id",
        "forecast_date",
        "actual_kwh",
        "baseline_kwh",
        forecast.alias("forecast_kwh"),
    )


def _relative_change(total: Column) -> Column:
    return try_divide(total, "level") - 1


def _clipped_relative_change(total: Column) -> Column:
    return least(
        greatest(zeroifnull(_relative_change(total)), lit(-MAX_RELATIVE_CHANGE)),
        lit(MAX_RELATIVE_CHANGE),
    )
