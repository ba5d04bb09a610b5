"""Small synthetic raw tables for edge-case tests, far dirtier than production data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from wattloom.sources.dataset import TABLE_SCHEMAS

START_TIME = datetime(2024, 1, 8)
END_TIME = datetime(2024, 3, 12)

# Only the "gateway" meter exceeds this row count.
HOT_METER_ROWS = 2_500

INVALID_VALUES = [
    None,
    "",
    " ",
    "-1",
    "-0.5",
    "NaN",
    "Infinity",
    "1e999",
    "0,4",
    "3 kWh",
    "1d",
    "0x1p1",
    "\t1",
    "x" * 500,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-01-10 24:00:00",
    "2024-01-10T01:00:00",
    " 2024-01-10 01:00:00",
]
OUTLIER_TIMESTAMPS = [
    "1969-12-31 23:30:15",
    "2000-01-01 00:00:00",
    "2038-01-19 03:14:07",
    "2024-03-10 02:30:00",
]

HOUSEHOLDS = [
    ("H1", "Aton", "Flat", "12"),
    ("H2", "Aton", "Flat", " 2.4e1 "),
    ("H3", "Aton", "Flat", "0"),
    ("H4", "aton ", "Terrace", "-3"),
    ("H5", ' Ñ, "old" \\ side ', "", "junk"),
    ("H6", "", None, None),
    ("0010", None, "Estate", "500"),
    ("H8", "Béton", "Flat", "5"),
]

# (meter id, ids of the households it moves between, possible reading intervals in seconds)
METERS = [
    ("gateway", ["0010", "H1"], [1, 7, 600, 1_500, 3_600]),
    ("007", ["H1"], [3_600]),
    ("M2", ["H1", "H2", "unlisted"], [3_600]),
    ("m2", ["H3"], [3_600]),
    ("M2 ", ["H4", "H5"], [3_600, 7_200]),
    ("Mé", ["H6", "H5"], [6 * 3_600]),
]

# Hour offsets from START_TIME during which every meter reads zero.
OUTAGE_RANGES = [range(118, 126), range(500, 505), range(900, 980)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    readings = [row for meter in METERS for row in _generate_meter_history(rng, *meter)]
    readings += [
        _make_raw_reading(
            rng, "never valid", "H2", START_TIME + timedelta(hours=9 * n), "ERR"
        )
        for n in range(30)
    ]
    readings += [
        ("m2", "H3", timestamp, "0.5", datetime(2024, 3, 10, 6), "stray.csv")
        for timestamp in OUTLIER_TIMESTAMPS
    ]
    readings += [("once", "H2", str(START_TIME), "1", START_TIME, "stray.csv")] * 40
    readings += [_make_noisy_duplicate(rng, row) for row in rng.sample(readings, 900)]
    late_rows = [
        _make_noisy_duplicate(rng, row)
        for row in rng.sample(readings, 400)
        if row[0] not in ("007", "Mé")
    ]
    late_rows += [
        _make_raw_reading(
            rng, "newcomer", "H8", END_TIME - timedelta(hours=20 * n), str(n % 3)
        )
        for n in range(20)
    ]
    rng.shuffle(readings)
    write_tables(
        output_dir,
        meter_readings=readings,
        late_readings=late_rows + late_rows[:10],
        reading_file_lines=_generate_file_lines(rng, readings),
        household_info=HOUSEHOLDS,
        household_updates=_generate_household_updates(rng),
        anomaly_labels=_generate_labels(rng),
    )


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> None:
    """Write every raw table as Parquet. Tables with no rows provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def _generate_meter_history(
    rng: random.Random, meter_id: str, household_ids: list[str], intervals: list[int]
) -> list[tuple]:
    rows, timestamp, household_id = [], START_TIME, household_ids[0]
    while timestamp < END_TIME:
        scenario = rng.choices(
            ["usual", "zero", "junk", "stuck", "gap", "move"], [20, 2, 2, 1, 1, 2]
        )[0]
        if scenario == "gap":
            timestamp += timedelta(
                hours=rng.choice(
                    [1, 1, 2, 5, 30] + [167, 168, 169] * (meter_id == "M2 ")
                )
            )
        elif scenario == "move":
            household_id = rng.choice(household_ids)
        for _ in range(rng.choice([1, 2, 3, 6, 30])):
            value = {
                "zero": rng.choice(["0", "-0.0"]),
                "junk": rng.choice(INVALID_VALUES),
                "stuck": "0.75",
            }.get(
                scenario,
                _random_valid_value(
                    rng,
                    (
                        0.2
                        if meter_id == "007" and timestamp > datetime(2024, 2, 20)
                        else 1
                    ),
                ),
            )
            if any(
                (timestamp - START_TIME) // timedelta(hours=1) in outage
                for outage in OUTAGE_RANGES
            ):
                value = "0.0"
            rows.append(
                _make_raw_reading(rng, meter_id, household_id, timestamp, value)
            )
            timestamp += timedelta(seconds=rng.choice(intervals))
    return rows


def _random_valid_value(rng: random.Random, scale: float = 1) -> str:
    value = (
        scale * rng.choices([0.1, 0.25, 0.5, 0.7, 1.0, 9.0], [5, 20, 40, 20, 10, 1])[0]
    )
    return rng.choice(["{:.3f}", "{:.3f}", " {:.2f} ", "+{:.3f}", "{:.4e}"]).format(
        value
    )


def _make_raw_reading(
    rng: random.Random,
    meter_id: str,
    household_id: str,
    timestamp: datetime,
    value: str | None,
) -> tuple:
    next_load = timestamp.replace(
        hour=timestamp.hour // 6 * 6, minute=0, second=0
    ) + timedelta(hours=6, microseconds=250)
    cutoff = timestamp + timedelta(days=1)
    load_times = [
        next_load,
        timestamp,
        cutoff + timedelta(seconds=0.9),
        cutoff + timedelta(seconds=1),
        next_load + timedelta(3),
    ]
    loaded_at = rng.choices(load_times, [94, 1, 2, 1, 2])[0]
    return (
        meter_id,
        household_id,
        str(timestamp),
        value,
        loaded_at,
        f"{loaded_at:%Y%m%d}.csv",
    )


def _make_noisy_duplicate(rng: random.Random, row: tuple) -> tuple:
    meter_id, household_id, timestamp, value, loaded_at, source_file = row
    return (
        rng.choices([meter_id, None, ""], [30, 1, 1])[0],
        rng.choices([household_id, "H4", None, ""], [25, 4, 1, 1])[0],
        timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS),
        rng.choice([value, _random_valid_value(rng), "0", rng.choice(INVALID_VALUES)]),
        min(loaded_at + timedelta(hours=rng.choice([-6, 0, 0, 6, 600])), END_TIME),
        source_file,
    )


def _generate_file_lines(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    edge_case_lines = [
        "",
        "   ",
        ",,,",
        "007",
        "#007,H1",
        'M2,H1,"",1',
        'M2,H1,"2024-03-04 01:00:00","0,4"',
        "a,b,c,d,e,f",
    ]
    lines = []
    for file_name in ["plain.csv", "_odd name/50%+é:*.csv.gz", "007", "second.csv"]:
        header = rng.choice(["meter,household,time,kWh", "just one heading"])
        data_lines = [_to_csv_line(row) for row in rng.sample(readings, 150)]
        body = rng.sample([*data_lines, *data_lines[:5], *edge_case_lines, header], 164)
        lines += [
            (file_name, 2 * index + 1, text)
            for index, text in enumerate(["  ", header, *body])
        ]
    return [*lines, ("header_only.csv", 1, "a,b,c,d"), ("blank.csv", 1, "")]


def _to_csv_line(row: tuple) -> str:
    return ",".join(
        f'"{field}"' if field and "," in field else field or "" for field in row[:4]
    )


def _generate_household_updates(rng: random.Random) -> list[tuple]:
    household_ids = ["H1", "H2", "h1", "H9", "", None]
    updates = [
        (
            update_id,
            rng.choice(household_ids),
            *rng.choice(HOUSEHOLDS)[1:],
            START_TIME + timedelta(rng.choice([0, 7, 40])),
        )
        for update_id in range(30)
    ]
    return updates + updates[:5]


def _generate_labels(rng: random.Random) -> list[tuple]:
    meter_ids = ["007", "M2", "m2", "m2", "absent", "", None]
    labels = [
        "NORMAL",
        "NORMAL",
        "SPIKE",
        "ZERO_EXTENDED",
        "DEVIATION",
        "UNSURE",
        "spike",
        None,
    ]
    timestamps = [
        None,
        *(START_TIME + timedelta(hours=hour) for hour in range(0, 1_500, 3)),
    ]
    return [
        (
            label_id,
            rng.choice(meter_ids),
            rng.choice(timestamps),
            rng.choice(labels),
            END_TIME + timedelta(label_id % 2),
        )
        for label_id in range(2_000)
    ]
