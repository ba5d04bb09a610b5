"""Tests for the ML models, using brute-force references and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df
from tests.comparison import run_reference_sql
from wattloom.learning import clusters, daily_forecast, house_types
from wattloom.learning.linear import LinearModel
from wattloom.learning.neighbours import find_nearest_neighbours
from wattloom.queries import models


def query_hourly_profiles(data_dir, keys, agg_func, condition="true") -> pd.DataFrame:
    """Pivot consumption by hour of day, keeping groups with all 24 hours and a positive total."""
    query = f"""SELECT {", ".join(keys)}, hour(timestamp) AS hour, {agg_func}(units_consumed) AS kwh
        FROM (SELECT *, timestamp::DATE AS date FROM result) WHERE {condition} GROUP BY ALL"""
    profiles = (
        run_reference_sql("imputed_readings", data_dir, query)
        .to_pandas()
        .pivot(index=keys, columns="hour", values="kwh")
    )
    return profiles[profiles.sum(axis=1, skipna=False) > 0]


def normalize_rows(profiles: pd.DataFrame) -> pd.DataFrame:
    return profiles.div(profiles.sum(axis=1), axis=0)


def make_shapes_df(spark, points: pd.DataFrame):
    shapes_pdf = pd.DataFrame(
        {
            "meter_id": points.index,
            "total_kwh": 1.0,
            "shape": points.to_numpy().tolist(),
        }
    )
    return spark.createDataFrame(shapes_pdf).checkpoint()


def assert_near_neighbours(neighbours: pd.DataFrame, shapes: pd.DataFrame):
    k = min(5, len(shapes) - 1)
    neighbours = neighbours.sort_values(["meter_id", "distance", "neighbour_id"])
    assert neighbours["position"].tolist() == list(range(1, k + 1)) * len(shapes)
    assert (
        not neighbours.duplicated(["meter_id", "neighbour_id"]).any()
        and (neighbours.meter_id != neighbours.neighbour_id).all()
    )
    offsets = (
        shapes.loc[neighbours.meter_id].to_numpy()
        - shapes.loc[neighbours.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours.distance, np.linalg.norm(offsets, axis=1), atol=1e-12
    )

    points = shapes.sort_index().to_numpy()
    exact_distances = np.concatenate(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )
    assert (neighbours.distance <= 1.25 * exact_distances + 1e-9).mean() >= 0.97


def area_under_curve(is_positive: pd.Series, score: pd.Series) -> float:
    num_positives = is_positive.sum()
    return (
        score.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_similar_meters_approximate_exact_neighbours(spark, data_dir):
    shapes = normalize_rows(
        query_hourly_profiles(data_dir, ["meter_id"], "avg", "is_valid")
    )
    assert_near_neighbours(
        models.similar_load_meters(spark, data_dir).toPandas(), shapes
    )


def test_neighbour_search_handles_many_duplicate_shapes(spark):
    rng = np.random.default_rng(0)
    points = rng.dirichlet(np.ones(24), 5)[rng.integers(5, size=6_000)] + rng.normal(
        0, 0.003, (6_000, 24)
    )
    points[::3] = points[0]
    shapes = pd.DataFrame(points, index=[f"M{i:04d}" for i in range(6_000)])
    assert_near_neighbours(
        find_nearest_neighbours(make_shapes_df(spark, shapes), stretch=128).toPandas(),
        shapes,
    )


def test_clusters_have_low_inertia_and_means_are_saved(spark, medium_dir, tmp_path):
    profiles = query_hourly_profiles(medium_dir, ["meter_id"], "avg", "is_valid")
    assignments = (
        models.load_shape_clusters(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("meter_id")
        .sort_index()
    )
    assert assignments.index.equals(profiles.index) and set(assignments.cluster) == set(
        range(5)
    )
    np.testing.assert_allclose(assignments.daily_kwh, profiles.sum(axis=1))

    shapes = normalize_rows(profiles)
    means = shapes.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - means, axis=2)
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(shapes)), assignments.cluster],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.35 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    saved_means = pd.read_parquet(tmp_path / "cluster_shapes").sort_values("cluster")
    np.testing.assert_allclose(np.stack(saved_means.mean_shape), means)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_duplicate_shapes_populate_as_many_clusters_as_possible(spark, distinct):
    points = np.full((300, 24), 1 / 24)
    points[1:distinct, 0] += np.logspace(-1, -9, 5)[: distinct - 1]
    shapes_df = make_shapes_df(spark, pd.DataFrame(points, index=map(str, range(300))))
    assert clusters.compute_cluster_means(
        shapes_df, clusters.fit_centroids(shapes_df, restarts=1)
    ).count() == min(distinct, 5)


def test_forecast_outperforms_moving_average_on_held_out_days(
    spark, medium_dir, tmp_path
):
    forecasts = models.learned_daily_forecast(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    eligible_days_sql = """SELECT meter_id, date, total_kwh, avg(total_kwh) OVER week AS baseline FROM result
        WINDOW week AS (PARTITION BY meter_id ORDER BY date
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        QUALIFY count(*) OVER week = 7 AND date >= '2024-02-19' ORDER BY ALL"""
    expected = run_reference_sql(
        "daily_totals", medium_dir, eligible_days_sql
    ).to_pandas()
    forecasts = forecasts.sort_values(["meter_id", "forecast_date"])
    np.testing.assert_allclose(forecasts.actual_kwh, expected.total_kwh, atol=1e-9)
    np.testing.assert_allclose(forecasts.baseline_kwh, expected.baseline, atol=1e-9)

    nonzero_days = forecasts[forecasts.actual_kwh > 0]
    model_error, baseline_error = (
        (nonzero_days[column] / nonzero_days.actual_kwh - 1).abs().median()
        for column in ("forecast_kwh", "baseline_kwh")
    )
    assert len(nonzero_days) >= 500 and model_error <= 0.9 * baseline_error
    assert (forecasts.forecast_kwh >= 0).all()
    assert set(
        LinearModel.load(spark, str(tmp_path / "daily_forecast_model")).weights
    ) == set(daily_forecast.FEATURES)


def test_forecast_features_do_not_leak_target(spark):
    history = [(date(2024, 1, 1) + timedelta(day), day + 1.0) for day in range(7)]
    rows = [
        (meter, *total)
        for meter, target_kwh in (("a", 0.0), ("b", 99.0))
        for total in [*history, (date(2024, 1, 8), target_kwh)]
    ]
    examples_df = daily_forecast.build_forecast_examples(
        make_df(spark, rows, "meter_id string, date date, total_kwh double")
    )
    first, second = examples_df.drop("meter_id", "actual_kwh").collect()
    assert first == second


def test_house_type_accuracy_on_held_out_households(spark, large_dir):
    predictions = models.learned_house_type(spark, large_dir).toPandas()
    held_out = predictions[predictions.usage == "TEST"]
    assert len(held_out) >= 50 and held_out.household_id.str[-1].isin(["0", "5"]).all()
    assert (held_out.predicted_type == held_out.house_type).mean() >= 0.7
    assert ((predictions.usage == "PREDICT") == predictions.house_type.isna()).all()
    assert set(predictions.predicted_type) <= set(
        predictions.house_type[predictions.usage == "TRAIN"]
    )


@pytest.mark.parametrize("types", [[], ["Flat"], ["Flat", "Farmhouse"]])
def test_house_type_prediction_handles_few_or_no_classes(spark, types):
    rows = [(name, name, "TRAIN", float(size)) for size, name in enumerate(types)] + [
        ("new", None, "PREDICT", 5.0)
    ]
    examples_df = make_df(
        spark, rows, "household_id string, house_type string, usage string, size double"
    )
    predictions_df = house_types.predict_types(
        examples_df.withColumns(dict.fromkeys(house_types.FEATURES, examples_df.size))
    )
    assert predictions_df.where("usage = 'PREDICT'").first().predicted_type == (
        types[-1] if types else None
    )


def test_unusual_day_scores_match_svd_reconstruction_error(spark, data_dir):
    profiles = query_hourly_profiles(data_dir, ["meter_id", "date"], "sum")
    centred = (normalize_rows(profiles) - normalize_rows(profiles).mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:3]
    scored = (
        models.learned_unusual_days(spark, data_dir)
        .toPandas()
        .sort_values(["meter_id", "date"])
    )
    np.testing.assert_allclose(scored.total_kwh, profiles.sum(axis=1))
    np.testing.assert_allclose(
        scored.score,
        np.linalg.norm(centred - centred @ components.T @ components, axis=1),
        atol=1e-9,
    )
