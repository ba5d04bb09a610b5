"""Transform Bronze rows to Silver in four cumulative stages, so that a job computes only what it needs.

The ``per_meter`` argument takes an operator that processes each meter independently. The result is the same
as applying it afterwards, but it runs while the regular (non-hot) meters are still partitioned by meter,
which avoids a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lead, lit, row_number

from wattloom import schemas
from wattloom.functions.clock import HOURS_PER_DAY, SECONDS_PER_DAY, epoch_hour
from wattloom.functions.frames import full_partition_frame
from wattloom.operators import anomalies
from wattloom.operators.cleaning import is_valid, last_valid_value, parse_readings
from wattloom.operators.coverage import fill_hourly_gaps
from wattloom.operators.households import (
    HOUSEHOLD_ATTRIBUTES,
    can_broadcast_households,
    broadcast_join_households,
    join_households,
)
from wattloom.operators.series import Fleet, Series, profile_fleet, map_series
from wattloom.settings import STANDARD_RULES, AnomalyRules

IMPUTED_COLUMNS = [
    "meter_id",
    "household_id",
    "timestamp",
    "hour_of_week",
    "units_consumed_raw",
    "units_consumed",
    "is_valid",
    "is_imputed",
    "ingestion_time",
    "empty_hours",
]

Operator = Callable[[DataFrame], DataFrame]


def _identity(readings: DataFrame) -> DataFrame:
    return readings


def imputed_readings(bronze: DataFrame, per_meter: Operator = _identity) -> DataFrame:
    """Return one parsed reading per meter and timestamp, with invalid values imputed in ``units_consumed``.

    An invalid reading is forward-filled from the meter's last valid value and marked ``is_imputed``.
    If there is no earlier valid value, it is set to zero and not marked. ``empty_hours`` counts the clock
    hours with no readings between this reading and the meter's next.
    """
    return _impute_parsed(parse_readings(bronze), profile_fleet(bronze), per_meter)


def build_measured_readings(
    bronze: DataFrame,
    baseline_days: int = STANDARD_RULES.baseline_days,
    per_meter: Operator = _identity,
) -> DataFrame:
    """Return imputed readings with the metrics that the anomaly rules compare against their thresholds."""
    return measure_parsed(
        parse_readings(bronze), profile_fleet(bronze), baseline_days, per_meter
    )


def build_flagged_readings(
    bronze: DataFrame,
    rules: AnomalyRules = STANDARD_RULES,
    per_meter: Operator = _identity,
) -> DataFrame:
    """Return measured readings with ``is_spike``, ``is_zero_extended`` and ``is_deviation``, after any gap filling."""
    return _flag_parsed(parse_readings(bronze), profile_fleet(bronze), rules, per_meter)


def build_silver_readings(
    bronze: DataFrame, households: DataFrame, rules: AnomalyRules = STANDARD_RULES
) -> DataFrame:
    """Build the Silver table: flagged readings enriched with household attributes.

    Households are joined last to keep their string columns out of the window sorts.
    """
    enriched = join_households(build_flagged_readings(bronze, rules), households)
    return enriched.select(*schemas.column_names(schemas.SILVER))


def build_silver_by_meter(
    parsed: DataFrame,
    fleet: Fleet | list[str],
    households: DataFrame,
    rules: AnomalyRules,
) -> DataFrame:
    """Build Silver rows with ``ingestion_time`` from parsed readings, keeping them partitioned by meter for writing.

    To preserve that partitioning, a household table too large to broadcast is joined before the shuffle by meter.
    ``fleet`` may also be a list of hot meter IDs; the session configuration then determines the number of tasks.
    """
    fleet = fleet if isinstance(fleet, Fleet) else Fleet(fleet)
    if can_broadcast_households(households):
        return broadcast_join_households(_flag_parsed(parsed, fleet, rules), households)
    return _flag_parsed(join_households(parsed, households), fleet, rules)


def measure_parsed(
    parsed: DataFrame,
    fleet: Fleet,
    baseline_days: int,
    per_meter: Operator = _identity,
    *,
    has_copies: bool = True
) -> DataFrame:
    """Like :func:`build_measured_readings`, but for parsed readings. See :func:`map_series` for ``has_copies``."""

    def compute_metrics(series: Series) -> DataFrame:
        return (
            _impute(series)
            .transform(anomalies.measure_zero_runs, series.slice)
            .transform(series.in_lanes)
            .transform(
                anomalies.measure_rolling_mean,
                series.lane_keys,
                baseline_days * SECONDS_PER_DAY,
            )
            .transform(anomalies.measure_weekly_pattern)
            .select(*_get_imputed_columns(parsed), *anomalies.MEASURE_COLUMNS)
            .transform(per_meter)
        )

    return map_series(
        parsed,
        fleet,
        compute_metrics,
        baseline_days * HOURS_PER_DAY,
        has_copies=has_copies,
    )


def _flag_parsed(
    parsed: DataFrame,
    fleet: Fleet,
    rules: AnomalyRules,
    per_meter: Operator = _identity,
) -> DataFrame:
    def apply_rules(measured: DataFrame) -> DataFrame:
        return per_meter(anomalies.flag_anomalies(measured, rules))

    # Fill gaps before the hot and regular meters are unioned, so regular meters keep their partitioning for the rules.
    def flag_subset(rows: DataFrame, subfleet: Fleet) -> DataFrame:
        if rules.fill_gap_hours:
            filled = fill_hourly_gaps(
                _impute_parsed(rows, subfleet), rules.fill_gap_hours
            )
            rows = filled.select(
                [name for name in rows.columns if name in filled.columns]
            )
        return measure_parsed(
            rows,
            subfleet,
            rules.baseline_days,
            apply_rules,
            has_copies=not rules.fill_gap_hours,
        )

    return fleet.map(parsed, flag_subset)


def _impute_parsed(
    parsed: DataFrame, fleet: Fleet, per_meter: Operator = _identity
) -> DataFrame:
    return map_series(
        parsed,
        fleet,
        lambda series: per_meter(_impute(series).select(_get_imputed_columns(parsed))),
    )


def _get_imputed_columns(parsed: DataFrame) -> list[str]:
    return [
        *IMPUTED_COLUMNS,
        *(name for name in HOUSEHOLD_ATTRIBUTES if name in parsed.columns),
    ]


def _impute(series: Series) -> DataFrame:
    """Forward-fill invalid values. The same pass adds row numbers and gap lengths; Spark prunes unused columns."""
    slice_window = series.slice
    next_hour = coalesce(epoch_hour(lead("second").over(slice_window)), "next_hour")
    rows = series.rows.withColumns(
        {
            "is_valid": is_valid(),
            "fill": coalesce(last_valid_value(slice_window), "carried_kwh"),
            "empty_hours": greatest(next_hour - epoch_hour(col("second")) - 1, lit(0)),
            "position": row_number().over(slice_window),
            "slice_size": count("*").over(full_partition_frame(slice_window)),
        }
    )
    return rows.selectExpr(
        "*",
        "coalesce(fill, 0) AS units_consumed",
        "NOT is_valid AND isnotnull(fill) AS is_imputed",
    )
