"""Builders for small synthetic test inputs."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.operators.households import parse_households
from wattloom.operators.landing import arrivals_to_bronze

# A Monday.
START = datetime(2024, 1, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at_hour(hours: float) -> datetime:
    return START + timedelta(seconds=round(hours * 3600))


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_reading(
    hour: float,
    value: object,
    meter: str = "M1",
    household: str = "H1",
    delay: float = 1,
) -> tuple:
    """Build a reading taken ``hour`` hours after :data:`START` that arrives ``delay`` hours later."""
    return (
        meter,
        household,
        str(at_hour(hour)),
        None if value is None else str(value),
        at_hour(hour + delay),
        "made_up.csv",
    )


def make_readings(
    values: Iterable[object], step: float = 1, **kwargs: object
) -> list[tuple]:
    """Build readings for a single meter, ``step`` hours apart."""
    return [
        make_reading(index * step, value, **kwargs)
        for index, value in enumerate(values)
    ]


def bronze(spark: SparkSession, arrivals: Iterable[tuple]) -> DataFrame:
    return arrivals_to_bronze(make_df(spark, arrivals, schemas.ARRIVALS))


def households(
    spark: SparkSession, rows: Iterable[tuple] = (("H1", "Aton", "Flat", "24"),)
) -> DataFrame:
    return parse_households(make_df(spark, rows, schemas.DELIVERED_HOUSEHOLDS))


def collect_values(
    df: DataFrame, *columns: str, by: Sequence[str] = ("meter_id", "timestamp")
) -> list:
    """Collect one column as a list of values, or several as a list of tuples, ordered by ``by``."""
    rows = df.orderBy(*by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(table_dir: str | Path) -> set[Path]:
    """List the data files in a table directory. Spark gives every file it writes a unique name."""
    return set(Path(table_dir).glob("[!_]*/**/part-*")) | set(
        Path(table_dir).glob("_*=*/**/part-*")
    )


def list_all_data_files(root_dir: str | Path) -> set[Path]:
    """Recursively list all data files in a directory, including those of staging tables and backups."""
    return set(Path(root_dir).rglob("part-*"))
