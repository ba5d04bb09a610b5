"""Predict a household's house type from its consumption patterns alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    floor,
    hour,
    isnull,
    lit,
    log1p,
    median,
    struct,
    substring,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from wattloom.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, is_weekend
from wattloom.functions.numbers import sum_where
from wattloom.learning.linear import fit_multinomial

HOURS_PER_DAY_PART = 3
DAY_PARTS = [f"from_{start}h" for start in range(0, HOURS_PER_DAY, HOURS_PER_DAY_PART)]
FEATURES = ["log_mean_day", "log_median_day", "weekend_lift", *DAY_PARTS]

# Labelled households whose ID ends in one of these suffixes are held out as the test set.
TEST_ID_SUFFIXES = ("0", "5")


def build_household_examples(
    readings_df: DataFrame, households_df: DataFrame, min_readings: int = HOURS_PER_WEEK
) -> DataFrame:
    """Build one feature row per known household with enough readings, assigned to TRAIN, TEST or PREDICT."""
    kwh = col("units_consumed")
    daily_df = (
        readings_df.withColumn("part", floor(hour("timestamp") / HOURS_PER_DAY_PART))
        .groupBy("household_id", to_date("timestamp").alias("date"))
        .agg(
            count("*").alias("readings"),
            F.sum(kwh).alias("kwh"),
            *(
                sum_where(col("part") == part, kwh).alias(name)
                for part, name in enumerate(DAY_PARTS)
            ),
        )
    )

    def log_mean_daily_kwh(condition: Column) -> Column:
        return log1p(avg(when(condition, col("kwh"))))

    weekend = is_weekend(col("date"))
    features_df = daily_df.groupBy("household_id").agg(
        F.sum("readings").alias("readings"),
        log_mean_daily_kwh(lit(True)).alias("log_mean_day"),
        log1p(median("kwh")).alias("log_median_day"),
        zeroifnull(log_mean_daily_kwh(weekend) - log_mean_daily_kwh(~weekend)).alias(
            "weekend_lift"
        ),
        *(
            zeroifnull(try_divide(F.sum(name), F.sum("kwh"))).alias(name)
            for name in DAY_PARTS
        ),
    )
    is_held_out = substring("household_id", -1, 1).isin(*TEST_ID_SUFFIXES)
    split = (
        when(isnull("house_type"), "PREDICT")
        .when(is_held_out, "TEST")
        .otherwise("TRAIN")
    )
    return (
        features_df.filter(col("readings") >= min_readings)
        .join(households_df, "household_id")
        .select("household_id", "house_type", split.alias("usage"), *FEATURES)
    )


def predict_types(examples_df: DataFrame) -> DataFrame:
    """Fit a multinomial logistic regression on the TRAIN split and predict a house type for every household."""
    models = fit_multinomial(
        examples_df.filter(col("usage") == "TRAIN"), FEATURES, "house_type"
    )
    class_scores = [
        struct(model.score().alias("score"), lit(label).alias("name"))
        for label, model in models.items()
    ]
    prediction = (
        array_max(array(*class_scores))["name"]
        if class_scores
        else lit(None).cast("string")
    )
    return examples_df.select(
        "household_id", "house_type", "usage", prediction.alias("predicted_type")
    )
