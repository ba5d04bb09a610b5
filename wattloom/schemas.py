"""DDL schemas for the input data and the stored layers.

Timestamps are in the supply area's local time, without a time zone. Energy is in kWh.
"""

DELIVERED_READINGS = (
    "meter_id string, household_id string, timestamp string, units_consumed string"
)
ARRIVALS = """
    meter_id string, household_id string, reading_time string, units_consumed string,
    ingestion_time timestamp_ntz, source_file string"""
FILE_LINES = "source_file string, line_no bigint, line_text string"
DELIVERED_HOUSEHOLDS = (
    "household_id string, city string, house_type string, avg_daily_consumption string"
)
HOUSEHOLD_UPDATES = (
    f"update_id bigint, {DELIVERED_HOUSEHOLDS}, updated_at timestamp_ntz"
)
LABELS = """
    label_id bigint, meter_id string, reading_at timestamp_ntz, verdict string, reviewed_at timestamp_ntz"""

BRONZE = f"{DELIVERED_READINGS}, _ingestion_time timestamp_ntz, _ingestion_date date, _source_file string"
SILVER = """
    meter_id string, household_id string, city string, house_type string, avg_daily_consumption double,
    timestamp timestamp_ntz, units_consumed_raw double, units_consumed double, is_valid boolean,
    is_imputed boolean, rolling_avg_7d double, is_spike boolean, is_zero_extended boolean,
    is_deviation boolean, hour_of_week int"""

HOURLY = """
    meter_id string, hour_start timestamp_ntz,
    avg_kwh double, min_kwh double, max_kwh double, sum_kwh double"""
DAILY = """
    meter_id string, date date, household_id string,
    total_kwh_daily double, avg_hourly_kwh double, anomaly_count bigint, peak_hour int"""
MONTHLY = """
    household_id string, month string, total_kwh_monthly double, avg_daily_kwh double,
    total_anomalies bigint, days_recorded bigint, anomaly_rate double"""
TRENDS = """
    meter_id string, city string, house_type string, date date, total_kwh_daily double,
    avg_hourly_kwh double, peak_hour int, sma_7day double, anomaly_count bigint"""
ALERTS = """
    meter_id string, household_id string, timestamp timestamp_ntz, units_consumed double,
    expected_value double, anomaly_type string, deviation_pct double, severity string"""
FORECAST = """
    meter_id string, forecast_date date, issued_at timestamp_ntz, forecast_kwh double, days_used int,
    actual_kwh double"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat ``name type, name type`` DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]
