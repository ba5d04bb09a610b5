"""Prepare DataFrames for MLlib estimators."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

ROWS_PER_TASK = 50_000


def to_feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a ``features`` vector column."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def coalesce_for_training(df: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each one costs a task in every training iteration."""
    return df.coalesce(max(math.ceil(df.count() / ROWS_PER_TASK), 1))
