"""Models trained on all meters: clustering, nearest neighbours, forecasting and anomaly scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.learning import anomaly_classifier, clusters, daily_forecast, house_types
from wattloom.learning.neighbours import find_nearest_neighbours
from wattloom.learning.shapes import compute_day_shapes, compute_meter_shapes
from wattloom.learning.unusual_days import score_days
from wattloom.operators.evaluation import final_verdicts
from wattloom.operators.landing import add_lineage
from wattloom.operators.rollups import daily_totals
from wattloom.operators.silver import build_flagged_readings, imputed_readings
from wattloom.plans.forecasts import forecast_from_model, train_forecast_model
from wattloom.queries.layers import LOAD_TIME
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import materialize, create_scratch_folder
from wattloom.sources.tables import Table


def similar_load_meters(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each meter's nearest neighbours by daily load shape, for use in imputing its missing readings."""
    return find_nearest_neighbours(
        materialize(
            compute_meter_shapes(imputed_readings(Dataset(spark, data_dir).readings()))
        ),
        count,
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster meters by daily load shape and save each cluster's mean shape."""
    shapes_df = materialize(
        compute_meter_shapes(imputed_readings(Dataset(spark, data_dir).readings()))
    )
    centroids = clusters.fit_centroids(shapes_df, count)
    means_df = clusters.compute_cluster_means(shapes_df, centroids)
    means_table = Table(
        spark,
        f"{output_dir or create_scratch_folder(spark)}/cluster_shapes",
        means_df.schema,
    )
    means_table.replace(means_df)
    return clusters.compute_cluster_members(shapes_df, centroids, means_table.read())


def learned_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2024, 2, 19),
) -> DataFrame:
    """Train and save a next-day model on daily totals before ``train_before``, then forecast the holdout period."""
    totals_df = daily_totals(imputed_readings(Dataset(spark, data_dir).readings()))
    examples_df = materialize(daily_forecast.build_forecast_examples(totals_df))
    is_training = col("forecast_date") < train_before
    model = daily_forecast.train(examples_df.filter(is_training))
    model.save(
        spark, f"{output_dir or create_scratch_folder(spark)}/daily_forecast_model"
    )
    return daily_forecast.predict(examples_df.filter(~is_training), model)


def learned_anomaly_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2024, 2, 12),
) -> DataFrame:
    """Train and save an anomaly classifier on labelled readings before ``train_before``, then score the holdout set."""
    data = Dataset(spark, data_dir)
    labels_df = final_verdicts(data.table("anomaly_labels"))
    examples_df = materialize(
        anomaly_classifier.build_labelled_examples(
            build_flagged_readings(data.readings()), labels_df
        )
    )
    is_training = col("timestamp") < timestamp_ntz_literal(train_before)
    model = anomaly_classifier.train(examples_df.filter(is_training))
    model.save(spark, f"{output_dir or create_scratch_folder(spark)}/anomaly_model")
    return anomaly_classifier.predict(examples_df.filter(~is_training), model)


def learned_house_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict house types from consumption patterns, including for households whose type is missing."""
    data = Dataset(spark, data_dir)
    examples_df = house_types.build_household_examples(
        imputed_readings(data.readings()), data.households()
    )
    return house_types.predict_types(materialize(examples_df))


def learned_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter-day by how far it deviates from the fleet's typical load shapes."""
    return score_days(
        materialize(
            compute_day_shapes(imputed_readings(Dataset(spark, data_dir).readings()))
        )
    )
