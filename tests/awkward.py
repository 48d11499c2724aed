"""A small dataset of edge-case rows that conform to the raw table schemas.

All data is synthetic, including the deliberately malformed lines and payloads.
Values are sampled from short lists to produce many duplicate keys and sort ties.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import ts
from triplake.services import ALL_SERVICES, GREEN, Service
from triplake.sources.dataset import standard_name
from triplake.sources.raw_schemas import RAW_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLE_COLUMNS = {
    **{service.table: RAW_COLUMNS[service] for service in ALL_SERVICES},
    "taxi_zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    "payment_descriptions": {"payment_type": "bigint", "description": "string"},
    "payment_names": {"payment_type_id": "bigint", "payment_type_name": "string"},
    "trip_csv_files": {"file_name": "string", "header_line": "string"},
    "trip_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "ride_messages": {
        "message_id": "bigint",
        "published_at": "timestamp_ntz",
        "payload": "string",
    },
    "trip_api_pages": {"export_id": "bigint", "page_no": "int", "body": "string"},
}

_PICKUP_TIMES = """
    1969-12-31T23:59:59.25 2019-01-01 2019-01-31T23:59:59.999999 2019-02-01 2019-10-05T08:00:59
    2020-01-07T10:00 2020-02-29T12:00:00.5 2020-10-05T08:00 2020-12-31T23:59:59 2021-01-01
    2021-01-20T11:59:59 2021-01-20T12:00 2021-01-31T23:59:59 2021-02-01T09:30 2021-02-20T18:00
    2021-03-14T02:30 2024-02-29T23:50 2024-03-10T02:15 2024-03-15T23:50 2025-11-15 2025-11-18T07:00
    2025-11-30T23:59:59 2025-12-01
"""
_EXTRACTION_TIMES = [
    "2020-12-01",
    "2021-01-01",
    "2021-03-14T23:59:59",
    "2021-03-15",
    "2025-12-01",
]
_DURATIONS = [-61, 0, 2, 59, 60, 600, 600, 601.5, 1500, 10800, 10801, None]
_AMOUNTS = [
    7.0,
    7.0,
    0.5,
    -12.25,
    0.0,
    -0.0,
    0.1 + 0.2,
    1.0625,
    0.0004,
    499.99,
    12345678.9,
    None,
]
_CODES = [
    "1",
    "1",
    " 2 ",
    "1.0",
    "2.5",
    "3.5",
    "-0.5",
    "+4",
    ".5",
    "6.",
    "2.50000000000000000001",
]
_CODES += [
    "",
    " ",
    "1e0",
    "1,0",
    "\t1",
    "1\n",
    "١",
    "NaN",
    "2147483647.4",
    "2147483648",
    None,
]
_COLUMN_VALUES = {
    "vendorid": [1, 1, 2, 4, 6, None],
    "pulocationid": [1, 1, 12, 37, 38, 263, 265, 999, None],
    "dolocationid": [23, 3, 3, 1, 37, 264, 0, None],
    "passenger_count": [1.0, 1.5, 2.5, 0.0, None],
    "trip_distance": [1.0, 1.0, 2.75, 0.0, -3.0, 99.99, 100.0, 1e7, 0.00025, None],
    "ratecodeid": [1.0, 2.5, 99.0, None],
    "payment_type": [0, 1, 1, 2, 5, 9, None],
    "store_and_fwd_flag": ["Y", "N", "n", "N ", "", "é", None],
    "dispatching_base_num": ["Q1", "q1", " Q1 ", "ß1", "Q1||", "", "  ", None],
    "affiliated_base_number": ["Q1", "Z", "a", "", "Ａ", "😀", None],
    "sr_flag": ["1", "2", "", None],
}

_HEADERS = {
    "yellow": "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,tip_amount,"
    "total_amount,Airport_fee,remark",
    "green": "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,PULocationID,"
    "DOLocationID,trip_distance,fare_amount,ehail_fee,total_amount,payment_type,trip_type,extra",
    "fhv": "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,"
    "SR_Flag,Affiliated_base_number",
}
_VALID_FIELDS = {
    "integer": ["1", "1", "1", "12", "01", '"1"', "-2", ""],
    "number": ["7", "7", "7.0", ".5", "-0", "3.", '""'],
    "time": ["2021-01-31 23:59:59", "2021-03-14 02:30:00", '"2021-05-01 00:00:00"', ""],
    "text": ["N", " N ", '"a, ""b"""', '""', "", "車庫", '"' + 'x,""' * 5000 + '"'],
}
_INVALID_FIELDS = {
    "integer": ["1.0", " 1", "+1", "9223372036854775808", "n/a", "-"],
    "number": ["1e3", "NaN", "1d", ".", "7 ", "Infinity"],
    "time": [
        "2021-02-30 10:00:00",
        "2021-01-01",
        "2021-01-01T10:00:00",
        "2021-01-01 24:00:00",
    ],
    "text": ['"open', 'stray"', "one,more"],
}

_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "17",
    '"text"',
    "{}",
    "{'lpep_pickup_datetime': 1}",
]
_EDGE_CASE_PAYLOADS += [
    '{"lpep_pickup_datetime": 1' + suffix
    for suffix in ("", "} x", "}{}", "},{}", "}]}")
]
_EDGE_CASE_PAYLOADS += ['[{"lpep_pickup_datetime": 1}]', '{"LPEP_PICKUP_DATETIME": 1}']
_EDGE_CASE_PAYLOADS += [
    f'{{"lpep_pickup_datetime": {fragment}}}'
    for fragment in (
        "1.0",
        '"1"',
        "-62135596800001",
        "253402300800000",
        '1, "PULocationID": 1.5',
        '1, "PULocationID": 9223372036854775808',
        '1, "tip_amount": "NaN"',
        '1, "tip_amount": true',
        '1, "tip_amount": [1]',
        '1, "lpep_dropoff_datetime": 253402300800000',
        '1, "lpep_dropoff_datetime": 253402300799999',
        '-62135596800000, "device": {"tip_amount": "x"}',
        "-300001",
        "-1",
        "1615689000000",
    )
]

_EDGE_CASE_PAGE_BODIES = [
    "[1]",
    "[{}, null]",
    "{}",
    "",
    "[{}",
    "[{}] x",
    "[[]]",
    "null",
]
_API_FIELD_VALUES = {
    "Trip_Pickup_DateTime": [
        "2019-06-01 10:00:00",
        "2019-06-31 10:00:00",
        "2019-06-01",
        5,
        None,
    ],
    "Trip_Dropoff_DateTime": ["2019-03-10 02:30:00", " 2019-06-01 10:00:00", None],
    "Passenger_Count": [1, -2, 2.5, 2.0, "3", 10**20, True, None],
    "Trip_Distance": [1, 0.1, 1e-7, "1.5", [1], None],
    "Payment_Type": ["Credit", "CREDIT", "Credit ", "", 1, {"kind": "Credit"}, None],
    "Tip_Amt": [0, 2.35, -1.5, "n/a", None],
    "remark": ['say "hi"', 7],
}


def write_dataset(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all raw tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    headers, lines = _generate_csv_files(rng)
    return {
        **{service.table: _generate_trips(rng, service) for service in ALL_SERVICES},
        "taxi_zones": [
            (1, "Harbour", 'The "Kettle", Lower', "Core"),
            (3, "Harbour", " Pêcherie\\ ", ""),
            (12, None, "line\nbreak", None),
            (23, "Hills", "tallow quay north", "Outer"),
            (37, "Hills", "Tallow Quay North", "Outer"),
            (38, "Harbour", "Tallow Quay North", "Outer"),
            (100, "Hills", "#Never Visited", "Outer"),
            (263, "Unmapped", "Unknown Zone", "Outer"),
            (264, "Unmapped", "NA", "N/A"),
            (265, None, None, None),
        ],
        "payment_descriptions": [
            (0, "Not stated"),
            (1, "Card"),
            (2, None),
            (5, "Not stated"),
        ],
        "payment_names": [(0, "quote"), (1, "card"), (2, "cash"), (4, "unknown")],
        "trip_csv_files": headers,
        "trip_csv_lines": lines,
        "ride_messages": _generate_messages(rng),
        "trip_api_pages": _generate_pages(rng),
    }


def _generate_trips(rng: random.Random, service: Service) -> list[tuple]:
    columns = [standard_name(column) for column in RAW_COLUMNS[service]]

    def sample_value(column: str) -> object:
        is_string_code = service == GREEN and column in (
            "ratecodeid",
            "payment_type",
            "trip_type",
        )
        return rng.choice(
            _CODES if is_string_code else _COLUMN_VALUES.get(column, _AMOUNTS)
        )

    def sample_lineage(pickup: datetime) -> dict[str, object]:
        extraction_times = [
            time for time in map(ts, _EXTRACTION_TIMES) if time >= pickup
        ]
        suffix = rng.choice(
            ["_2020-12.csv.gz", "_2021-01.csv.gz", "_2021-02_b.csv", ""]
        )
        return {
            "source_file": service.table + suffix,
            "extracted_at": rng.choice(extraction_times),
        }

    trips = []
    for _ in range(700):
        pickup, duration = ts(rng.choice(_PICKUP_TIMES.split())), rng.choice(_DURATIONS)
        overrides = {
            "pickup_datetime": pickup if rng.random() < 0.95 else None,
            "dropoff_datetime": (
                None if duration is None else pickup + timedelta(seconds=duration)
            ),
            **sample_lineage(pickup),
        }
        trip = {column: sample_value(column) for column in columns} | overrides
        changed_cols = rng.sample(
            [column for column in columns if column not in overrides], 2
        )
        versions = [
            trip,
            trip | sample_lineage(pickup),
            trip | {name: sample_value(name) for name in changed_cols},
        ]
        trips += [trip, *rng.sample(versions, rng.randint(0, 3))]
    base_trip = trips[0] | {
        "pickup_datetime": ts("2020-01-07"),
        "dropoff_datetime": None,
    }
    trips += [
        base_trip | {"pulocationid": 1, "dolocationid": 23},
        base_trip | {"pulocationid": 12, "dolocationid": 3},
        base_trip | {"extracted_at": ts("2020-12-01")},
        base_trip
        | {"extracted_at": ts("2025-12-01")}
        | {"pickup_datetime": None, "dropoff_datetime": ts("2020-01-07")},
    ]
    rng.shuffle(trips)
    return [tuple(trip[column] for column in columns) for trip in trips]


def _generate_csv_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def infer_field_type(name: str) -> str:
        if name.endswith("datetime"):
            return "time"
        if name.endswith(("id", "type", "count")):
            return "integer"
        return (
            "number"
            if name.endswith(("amount", "fee", "distance", "extra"))
            else "text"
        )

    headers, lines = [], [("unlisted_tripdata_2021-01.csv.gz", "1,2")]
    for service, header in _HEADERS.items():
        for month in ("2020-11", "2020-12", "2021-01", "2021-02", "2021-03", "2021-04"):
            file_name, columns = f"{service}_tripdata_{month}.csv.gz", header.split(",")
            columns = {"2020-11": columns[:-1], "2021-03": columns[::-1]}.get(
                month, columns
            )
            header_line = (
                ",".join(columns).upper() if month == "2021-01" else ",".join(columns)
            )
            field_types = [infer_field_type(name.lower()) for name in columns]
            rows = [
                [rng.choice(_VALID_FIELDS[dtype]) for dtype in field_types]
                for _ in range(60)
            ]
            if month == "2021-02":
                for row in rows[::2]:
                    for position in rng.sample(range(len(row)), rng.randint(1, 2)):
                        row[position] = rng.choice(
                            _INVALID_FIELDS[field_types[position]]
                        )
                rows += [
                    [""],
                    ["  "],
                    rows[1][:-1],
                    [header_line],
                    [header_line],
                    ["#" * 3000],
                ]
            if month == "2021-04":
                january_file = file_name.replace("04", "01")
                rows += [[text] for name, text in lines if name == january_file][:9]
            headers.append((file_name, header_line))
            if month != "2020-12":
                lines += [(file_name, ",".join(row)) for row in rows + rows[:5]]
    return headers, [(3 * i, *line) for i, line in enumerate(lines)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads, clock_ms = [], 1_759_276_800_000 - 3 * 3_600_000
    for _ in range(900):
        clock_ms += rng.choice(
            [0, 1, 4_999, 5_000, 60_000, 295_000, 300_000, 300_000, 300_001]
        )
        ride = {
            "PULocationID": rng.choice([1, 1, 1, 12, 37, 999, None]),
            "DOLocationID": rng.choice([1, 23, 265, None]),
            "lpep_pickup_datetime": clock_ms
            - rng.choice([0, 0, 0, 5_000, 305_000, 90_000_000]),
            "lpep_dropoff_datetime": rng.choice([clock_ms + 600_000, None]),
            "trip_distance": rng.choice([5, 5.01, 0.0, None]),
            "total_amount": rng.choice([10, -3.5, 0.1, None]),
            "tip_amount": rng.choice([1.25, None, None]),
        }
        serializations = [json.dumps(ride), json.dumps(ride, sort_keys=True, indent=1)]
        payloads += serializations[: rng.randint(1, 2)]
    for payload in _EDGE_CASE_PAYLOADS:
        payloads.insert(rng.randrange(len(payloads)), payload)
    start = ts("2025-12-16T18:02:30") - timedelta(minutes=6)
    messages = [
        (7 * i, start + timedelta(minutes=i // 100), payload)
        for i, payload in enumerate(payloads)
    ]
    rng.shuffle(messages)
    return messages


def _generate_pages(rng: random.Random) -> list[tuple]:
    def make_body() -> str:
        field_sets = [
            rng.sample(list(_API_FIELD_VALUES), rng.randint(0, 7)) for _ in range(12)
        ]
        records = [
            {name: rng.choice(_API_FIELD_VALUES[name]) for name in fields}
            for fields in field_sets
        ]
        return json.dumps(records)

    exports = [
        {1: make_body(), 2: make_body(), 3: " [\n] ", 4: make_body()},
        {1: make_body(), 2: make_body(), 4: make_body(), 5: "[]"},
        {2: make_body(), 3: make_body()},
        {1: "[]", 2: make_body()},
        {-1: make_body(), 0: make_body(), 1: make_body(), 2**31 - 1: make_body()},
        dict(enumerate([make_body(), *_EDGE_CASE_PAGE_BODIES, make_body()], start=1)),
    ]
    return [
        (export_id, *page)
        for export_id, pages in enumerate(exports)
        for page in pages.items()
    ]
