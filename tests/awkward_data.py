"""A small, entirely synthetic test dataset with many edge cases.

A third of the flights are skewed to one airport, IDs are sparse and partly negative, some codes differ only in case,
and the CSV lines are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from groundstop.sources.schemas import (
    DELAY_COLUMNS,
    FLIGHT_RECORD_SCHEMA,
    TABLE_SCHEMAS,
)

NAN = float("nan")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
CODE_SHEET_SCHEMA = {"line_no": "bigint", "iata_code": "string", "airport": "string"}
SCHEMAS = {
    **TABLE_SCHEMAS,
    "flights": {
        **TABLE_SCHEMAS["flights"],
        "scheduled_departure": "int",
        **dict.fromkeys(("departure_delay", "taxi_out", "block_overrun"), "double"),
        "diverted": "int",
        "remark": "string",
        "spare_field": "string",
        "reported_at": "timestamp_ntz",
    },
    "a_codes": CODE_SHEET_SCHEMA,
    "n_codes": CODE_SHEET_SCHEMA,
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "event.type": "string",
        "value": "double",
        "count": "int",
    },
}

CARRIERS = ["AA", "aa", "B.B", "C `C", "", "flight_count", "ÉÉ"]
AIRPORT_CODES = [f"P{number:02d}" for number in range(26)]
UNMATCHED_CODES = ["p00", " P01", "70000", "70001", "70002", "XXX", ""]
REMARKS = [
    None,
    "",
    "NA",
    " padded ",
    'a "quoted", word',
    "back\\slash\\",
    "two\nlines\r\nthree\r",
    "#\t😀",
    "é" * 9000,
]
VALID_CSV_LINE = "1,2,AA,10,T1,P00,P01,60.5,0,,,,,,,100,fine"


def write_table(
    data_dir: Path, name: str, rows: list, file_name: str | None = None
) -> None:
    """Write rows, given as dicts or tuples, to Parquet with the named input table's schema."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[type_name])
            for column, type_name in SCHEMAS[name].items()
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path = Path(data_dir) / f"{file_name or name}.parquet"
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the column has no NaN values.
    pq.write_table(pa.Table.from_pylist(records, schema), path, write_statistics=False)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    for name, rows in make_edge_case_tables(seed).items():
        write_table(data_dir, name, rows)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    flights = _make_flights(rng)
    row_ids = [flight["row_id"] for flight in flights]
    return {
        "flights": flights,
        "flight_updates": _make_updates(rng, row_ids),
        "flight_csv_lines": _make_csv_lines(),
        "planned_flights": _make_planned_flights(rng),
        "forecast_log": _make_forecasts(rng),
        "split_lists": _make_split_lists(rng, row_ids),
        "airlines": [("AA", "Alpha Air"), ("B.B", ""), ("ZZ", "Unused")],
        "airports": _make_airports(rng),
        "a_codes": [
            (9, "P00", "Second"),
            (4, "P00", "First"),
            (12, "P00", " FIRST\t"),
            (1, "P01", None),
            (2, "P02", "  "),
            (3, None, "Nowhere"),
            (5, "P03", "Port 4"),
        ],
        "n_codes": [
            (1, "70000", "second"),
            (2, "70001", " Île  Haute\n"),
            (3, "70002", None),
        ],
        "geo_centers": [
            (7, 10.0, 10.0),
            (3, 10.0, 10.0),
            (-1, -40.0, 170.0),
            (2**40, 45.0, -100.0),
            (9, 89.0, 0.0),
        ],
        "events": [
            (
                2**60 + rng.randrange(40),
                _random_timestamp(rng),
                rng.choice(["a", "A", "", None]),
                rng.choice([-1.5, 2.0, NAN]),
                None,
            )
            for _ in range(60)
        ],
    }


def make_flight_record(rng: random.Random) -> dict:
    """Generate a random flight record with all 16 columns."""

    def random_airport() -> str:
        return (
            "P00"
            if rng.random() < 1 / 3
            else rng.choice(AIRPORT_CODES + UNMATCHED_CODES)
        )

    is_delayed = rng.random() < 0.3
    delay_minutes = [0.0, -0.0, -1.0, -0.5, 7.0, 12.25, 900.0, NAN]
    delays = {
        name: rng.choice(delay_minutes) if is_delayed else None
        for name in DELAY_COLUMNS
    }
    return {
        "flight_month": rng.choice([*range(1, 13), 0, 13, -3]),
        "flight_day": rng.choice([*range(1, 32), 0, 31, 99]),
        "airline": rng.choice(CARRIERS),
        "flight_number": rng.choice([1, 2, 77, 2**31 - 1, -(2**31)]),
        "tail_number": rng.choice(
            [None, "", "UNKNOWN", *(f"T{number}" for number in range(20))]
        ),
        "origin_airport": random_airport(),
        "destination_airport": random_airport(),
        "scheduled_time": rng.choice([None, NAN, 45.0, 60.5, 61.0, 200.0]),
        "flight_status": int(rng.random() < 0.2),
        "cancellation_reason": rng.choice([None, None, "A", "a", " B", "", "😀", "￮"]),
        **delays,
        "security_delay": 0.1 if is_delayed else None,
        "weather_delay": rng.choice([None, NAN]),
        "distance": rng.choice([0, 100, 101, 2500]),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(
        days=rng.randrange(4) * 29, microseconds=rng.choice([-1, 0, 123456])
    )
    return None if rng.random() < 0.15 else datetime(2020, 2, 1) + offset


def _make_flights(rng: random.Random) -> list[dict]:
    records = [make_flight_record(rng) for _ in range(380)]
    records += [records[0]] * 8 + [
        {**records[1], "flight_month": 5, "flight_day": 5, "flight_status": 1}
    ] * 12
    return [
        {
            "row_id": row_id * 1_000_000_007,
            **flight,
            "scheduled_departure": rng.choice([None, 600, 1201]),
            "departure_delay": 5000.0 if index == 5 else rng.choice([None, -3.0, 4.0]),
            "taxi_out": (
                None if flight["flight_status"] else rng.choice([0.0, 0.5, 1.0])
            ),
            "block_overrun": rng.choice([NAN, -2.0, 3.0]),
            "diverted": rng.choice([None, 0, 0]),
            "remark": rng.choice(REMARKS),
            "reported_at": _random_timestamp(rng),
        }
        for index, (row_id, flight) in enumerate(
            zip(rng.sample(range(-500, 500), len(records)), records)
        )
    ]


def _make_updates(rng: random.Random, row_ids: list[int]) -> list[dict]:
    target_ids = [*row_ids[:25], 1, 2, 3]
    updates = [
        {
            "update_id": update_id,
            "row_id": rng.choice(target_ids),
            **make_flight_record(rng),
            "reported_at": _random_timestamp(rng),
        }
        for update_id in rng.sample(range(-50, 50), 70)
    ]
    superseded_update = {
        **updates[0],
        "update_id": -99,
        "airline": "GONE",
        "reported_at": None,
    }
    return [superseded_update, *updates, *updates[:10]]


def _make_planned_flights(rng: random.Random) -> list[dict]:
    plans = [
        {
            name: None if rng.random() < 0.1 else value
            for name, value in make_flight_record(rng).items()
        }
        for _ in range(80)
    ]
    plans += [{}, plans[0], {**plans[1], "airline": "NEW", "origin_airport": "IDLE"}]
    return [{"plan_id": plan_id, **plan} for plan_id, plan in enumerate(plans)]


def _make_airports(rng: random.Random) -> list[tuple]:
    coordinates = [
        (round(rng.uniform(0, 70), 3), round(rng.uniform(-180, 180), 3))
        for _ in range(len(AIRPORT_CODES) + 1)
    ]
    coordinates[5:10] = [
        (None, 3.0),
        (4.0, NAN),
        coordinates[0],
        (0.0, 179.5),
        (-0.5, -179.5),
    ]
    return [
        (
            code,
            f" Port {index} ",
            rng.choice([None, "", "Town"]),
            rng.choice([None, "ca", "CA", " CA"]),
            *lat_lon,
        )
        for index, (code, lat_lon) in enumerate(
            zip([*AIRPORT_CODES, "IDLE"], coordinates)
        )
    ]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    def make_forecast(forecast_id: int) -> tuple:
        model = rng.choice(
            ["big", "big", "big", "Big", "", None, "all flown", "all cancelled"]
        )
        status = {"all flown": 0, "all cancelled": 1}.get(
            model, rng.choice([0, 0, 0, 1, 2, None])
        )
        score = rng.choice(
            [
                rng.random(),
                rng.randrange(11) / 10,
                rng.choice([None, NAN, -1.0, 99.0, 0.1 + 0.2]),
            ]
        )
        return (
            forecast_id,
            model,
            rng.choice(["AA", "aa", None]),
            score,
            status,
            _random_timestamp(rng),
        )

    return [make_forecast(forecast_id) for forecast_id in range(600)]


def _make_split_lists(rng: random.Random, row_ids: list[int]) -> list[tuple]:
    return [
        *(
            (
                rng.choice([*row_ids, 5]),
                "mixed",
                rng.choice(["train", "train", "test", "Test"]),
            )
            for _ in range(500)
        ),
        *((row_id, "no test", "train") for row_id in row_ids[:30]),
        *((row_id, f"single {row_id}", "train") for row_id in row_ids[:3]),
        (5, "unknown ids", "train"),
        (row_ids[0], "no sides", "valid"),
    ]


def _make_csv_lines() -> list[tuple]:
    header = ",".join([*map(str.upper, FLIGHT_RECORD_SCHEMA), "NA"])
    fields = VALID_CSV_LINE.split(",")

    def replace_field(index: int, text: str) -> str:
        return ",".join([*fields[:index], text, *fields[index + 1 :]])

    integers = [
        "+7",
        "007",
        " 7",
        "7\n",
        "7.0",
        "2147483648",
        "9" * 30,
        "٣",
        "NA",
        '"N/A"',
        '""',
        "-",
    ]
    decimals = [
        "1e3",
        ".5",
        "5.",
        "-1E-2",
        "1e999",
        "Infinity",
        "nan",
        "1d",
        "0x10",
        ".",
        "NULL",
    ]
    remarks = [
        '"a, ""b"""',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        "back\\",
        '"' + 'x""' * 20_000 + '"',
        "a,b",
    ]
    files = {
        "broken.csv": [
            header,
            *(replace_field(0, text) for text in integers),
            *(replace_field(7, text) for text in decimals),
            *(replace_field(16, text) for text in remarks),
            *(replace_field(8, text) for text in ("2", "-0", "")),
            ",".join(f'"{field}"' for field in fields),
            *(None, "", " ", VALID_CSV_LINE[:20]),
        ],
        "sound.csv": [header, VALID_CSV_LINE, VALID_CSV_LINE, replace_field(3, "")],
        "header only.csv": ['a,"b,c",,a'],
        "empty header.csv": ["", VALID_CSV_LINE],
        "broken header.csv": ['a"b', "1"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines += [
        ("sound.csv", 1, "second,header"),
        ("empty header.csv", 1, header),
        ("headless.csv", 2, VALID_CSV_LINE),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
