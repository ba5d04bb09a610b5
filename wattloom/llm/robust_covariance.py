"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using Spark aggregations.

A group's estimate is the mean and covariance of the fixed-fraction subset of its vectors whose covariance has the
smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic
initializations. Each variance is regularized by adding a floor (Boudt et al., 2020), since a statistic may be constant
across most of a group.

A model is a row with the array columns ``mean`` and ``precision``; matrices are stored in row-major order. Models stay
in DataFrames and are never collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log2,
    percentile,
    struct,
    transform,
    zip_with,
)

from wattloom.functions.vectors import vector
from wattloom.operators.skew import salted_join
from wattloom.sources.scratch import materialize

# Distances are binned into bands about 0.5% wide, so groups are pre-aggregated before the shuffle and never sorted.
BANDS_PER_OCTAVE = 64

# A trial has converged once a step reduces its determinant by less than this fraction.
TOLERANCE = 0.01

TRIAL_KEY = ["group", "start"]


def fit_robust_covariance(
    vectors: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float,
    max_steps: int = 30,
) -> DataFrame:
    """Fit one model per ``group``, including the ``log_determinant`` of its covariance.

    Args:
        vectors: DataFrame with a non-null ``group`` and coordinates ``x_0``, ``x_1``, ... It is scanned in every step,
            so it should be materialized.
        std_floors: Minimum standard deviation of each coordinate; must be positive.
        support_fraction: Fraction of each group used for its estimate, from 0.5 to 1. The remaining vectors may be
            arbitrary outliers.
        max_steps: Maximum number of concentration steps.
    """
    trials = vectors.withColumn("start", explode(lit([0, 1])))
    models = materialize(
        _add_precision_matrix(_initialize_models(vectors, std_floors), std_floors)
    )
    for step in range(max_steps):
        improvement = col("before") - col("log_determinant") if step else lit(math.inf)
        refitted = _add_precision_matrix(
            _run_concentration_step(trials, models, len(std_floors), support_fraction),
            std_floors,
        )
        refitted = refitted.withColumn(
            "improving", col("improving") & (improvement > TOLERANCE)
        ).drop("before")
        observation = Observation()
        models = materialize(
            refitted.observe(observation, count_if("improving").alias("improving"))
        )
        if not observation.get["improving"]:
            break

    # Consistency correction: the central subset of a normal sample underestimates the covariance by a known factor.
    dimensions = len(std_floors)
    correction = (
        support_fraction
        / chi_square_cdf(
            chi_square_quantile(support_fraction, dimensions), dimensions + 2
        )
        if support_fraction < 1
        else 1
    )
    best_models = models.groupBy("group").agg(
        F.min(struct("log_determinant", "start", "mean", "covariance")).alias("best")
    )
    corrected_covariance = transform(
        "best.covariance", lambda entry: entry * correction
    ).alias("covariance")
    return _add_precision_matrix(
        best_models.select("group", "best.mean", corrected_covariance), std_floors
    ).drop("covariance")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance between a row's coordinates and the model in the same row."""
    deviations = [f"(x_{i} - get(mean, {i}))" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * get(precision, {i * dimensions + j}) * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile for ``probability``, using the Wilson-Hilferty approximation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Return the approximate chi-square CDF at ``value``; the inverse of :func:`chi_square_quantile`."""
    return _wilson_hilferty_distribution(degrees_of_freedom).cdf(
        math.cbrt(value / degrees_of_freedom)
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    return NormalDist(
        1 - 2 / (9 * degrees_of_freedom), math.sqrt(2 / (9 * degrees_of_freedom))
    )


def _initialize_models(vectors: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Build two diagonal-covariance initial models per group: from means and variances, and from medians and IQRs."""
    axes = range(len(std_floors))

    def initial_model_sql(
        start_id: int, mean_template: str, variance_template: str
    ) -> str:
        mean = ", ".join(mean_template.format(i) for i in axes)
        covariance = ", ".join(
            variance_template.format(i) if i == j else "0D"
            for i, j in product(axes, axes)
        )
        return f"struct({start_id} AS start, array({mean}) AS mean, array({covariance}) AS covariance, true AS improving)"

    # With values quantized to a quarter of the floor, exact quartiles need only a few hundred counters per group.
    quartiles = (
        expr(
            f"percentile(rint(x_{i} / {floor / 4}D) * {floor / 4}D, array(0.25, 0.5, 0.75)) AS quartiles_{i}"
        )
        for i, floor in enumerate(std_floors)
    )
    moments = (
        expr(f"{agg_name}(x_{i}) AS {agg_name}_{i}")
        for i in axes
        for agg_name in ("avg", "var_pop")
    )
    classical = initial_model_sql(0, "avg_{0}", "var_pop_{0}")
    robust = initial_model_sql(
        1, "quartiles_{0}[1]", "pow((quartiles_{0}[2] - quartiles_{0}[0]) / 1.349, 2)"
    )
    summary = vectors.groupBy("group").agg(
        count("*").alias("size"), *quartiles, *moments
    )
    return summary.selectExpr("group", "size", f"inline(array({classical}, {robust}))")


def _run_concentration_step(
    trials: DataFrame, models: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Refit each model's mean and covariance on the nearest ``support_fraction`` of its group, including all ties."""
    band = F.floor(
        log2(squared_mahalanobis_distance(dimensions) + 1e-6) * BANDS_PER_OCTAVE
    )
    cutoffs = (
        salted_join(trials, models, TRIAL_KEY)
        .groupBy(TRIAL_KEY)
        .agg(percentile(band, support_fraction).alias("edge"))
    )
    inliers = salted_join(
        trials, materialize(models.join(cutoffs, TRIAL_KEY)), TRIAL_KEY
    ).filter(band <= col("edge"))
    axes = range(dimensions)
    second_moments = (
        f"sum(x_{min(i, j)} * x_{max(i, j)}) / count(*)" for i, j in product(axes, axes)
    )
    moments = inliers.groupBy(
        *TRIAL_KEY, "size", "improving", col("log_determinant").alias("before")
    ).agg(
        expr(f"array({', '.join(f'sum(x_{i}) / count(*)' for i in axes)}) AS mean"),
        expr(f"array({', '.join(second_moments)}) AS covariance"),
    )
    covariance = expr(
        f"transform(covariance, (cell, k) -> cell - mean[k DIV {dimensions}] * mean[k % {dimensions}])"
    )
    return moments.withColumn("covariance", covariance)


def _add_precision_matrix(models: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Add the ``precision`` and ``log_determinant`` of the regularized ``covariance``, using the sweep operator."""
    dimensions = len(std_floors)
    ridge = vector(
        std_floors[i] ** 2 * (i == j) for i, j in product(range(dimensions), repeat=2)
    )
    pivot = f"so_far.matrix[p * {dimensions + 1}]"
    i = f"(k DIV {dimensions})"
    j = f"(k % {dimensions})"
    sweep_sql = f"""
        aggregate(sequence(0, {dimensions - 1}), struct(0D AS log_determinant, floored AS matrix), (so_far, p) -> struct(
            so_far.log_determinant + ln({pivot}) AS log_determinant,
            transform(so_far.matrix, (cell, k) -> CASE
                WHEN {i} = p AND {j} = p THEN -1 / cell
                WHEN {i} = p OR {j} = p THEN cell / {pivot}
                ELSE cell - so_far.matrix[{i} * {dimensions} + p] * so_far.matrix[p * {dimensions} + {j}] / {pivot}
            END) AS matrix
        ))"""
    return (
        models.withColumn(
            "floored", zip_with("covariance", ridge, lambda entry, floor: entry + floor)
        )
        .selectExpr("*", f"{sweep_sql} AS swept")
        .selectExpr(
            *models.columns,
            "swept.log_determinant",
            "transform(swept.matrix, cell -> -cell) AS precision",
        )
    )
