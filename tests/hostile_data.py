"""Adversarial datasets with boundary values for every column type.

All values here are synthetic, including the corrupted text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "trip_records",
    "archived_trip_records",
    "legacy_trip_records",
    "warehouse_trips",
    "zone_lookup",
    "zone_file_lines",
    "location_registry",
    "borough_counties",
    "load_runs",
)

_DOUBLES = [
    *(
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        0.004,
        0.005,
        0.015,
        1.005,
        2.675,
        -2.675,
        0.9,
        -0.9,
        2.9,
    ),
    *(
        6.9,
        99999998.999,
        99999999.0,
        -99999999.0,
        2147483647.9,
        2147483648.0,
        -2147483648.9,
        1e300,
    ),
]
_LONGS = [None, 0, -1, 1, 2, 264, 265, 300, 2**31, 2**63 - 1, -(2**63)]
_INTS = [0, -1, 1, 5, 7, 99, 860, 2400, -15, 2**31 - 1, -(2**31)]
_AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.01", "-3.35", "99999999.99", "-99999999.99")
]
_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "Y ",
    'a "b", c',
    "it's",
    "back\\slash",
    "Å",
    "Å",
    "\U0001f695",
]
_TIME_TEXTS = [
    *(
        None,
        "",
        " ",
        "2018-03-11 02:30:00",
        "2018-02-29 10:00:00",
        "2018-03-01 24:00:00",
    ),
    *(
        "2018-03-01 10:00:60",
        "2018-3-1 10:00:00",
        "2018-03-01 10:00:00\n",
        "2018-03-01",
    ),
    *("2018-03-01 10:00:00.5", "2018-03-01T10:00:00Z", "0000-01-01 00:00:00"),
]
_DATE_KEYS = [
    *(0, -150, 2024011, 20230229, 20241301, 20240500),
    *(15821010, 20171231, 20240229, 20301231),
]
_SECONDS = [-60, 0, 30, 30.000001, 90, 150, 86369.999999, 86370, 86400 * 400]
_ZONE_LINES = [
    *(
        "7,a,b,c",
        '"7","","",""',
        "007,,,",
        '8,"a""",""""," "',
        '9,a"b,c,d',
        '9,"a"b,c,d',
    ),
    *(
        " 9,a,b,c",
        "-9,a,b,c",
        "1234567890123456789,a,b,c",
        "123456789012345678,a,b,c",
        "٣,a,b,c",
    ),
    *(" ", ",,,", "9,a,b,c\r", '9,a\\,"b\\",c', "9,a,b,c,"),
    *('10,"' + 'x""' * 30000 + '",b,c', '11,"' + "x" * 90000),
]


def write_empty(source: Path, target: Path) -> str:
    """Copy the schemas of a dataset, without rows."""
    for name in TABLES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)


def write_adversarial(source: Path, target: Path, seed: int = 7) -> str:
    """Copy a dataset, shuffling its rows and replacing many values with extreme ones."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        _CORRUPTORS_BY_TABLE[name](rows, table.schema, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _inject_extreme_values(rows, fields, chance, fraction):
    pools = {"double": _DOUBLES, "int64": _LONGS, "int32": _INTS, "string": _TEXTS}
    for field in fields:
        pool = (
            _AMOUNTS
            if pa.types.is_decimal(field.type)
            else pools.get(str(field.type), [None])
        )
        for row in chance.sample(rows, round(len(rows) * fraction)):
            row[field.name] = chance.choice(pool)


def _corrupt_trip_records(rows, schema, chance):
    excluded_columns = ("source_row", "source_file", "source_month", "archived_at")
    _inject_extreme_values(
        rows,
        [field for field in schema if field.name not in excluded_columns],
        chance,
        0.06,
    )
    for row in chance.sample(rows, len(rows) // 8):
        if pickup := row["lpep_pickup_datetime"]:
            row["lpep_dropoff_datetime"] = pickup + timedelta(
                seconds=chance.choice(_SECONDS)
            )

    # Add trips in the DST gap and overlap, and a month with no valid records.
    base_row = rows[0] | {"trip_distance": 1.0, "fare_amount": 5.0}
    extra_rows = [base_row | {"source_month": 202310, "lpep_pickup_datetime": None}]
    for pickup in map(
        datetime.fromisoformat, ("20250309T0150", "20250309T0230", "20241103T0130")
    ):
        dropoff = pickup + timedelta(minutes=80)
        timestamps = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": dropoff}
        extra_rows.append(
            base_row | timestamps | {"source_month": pickup.year * 100 + pickup.month}
        )

    # Add duplicate groups whose reversal count is below, equal to or above the number of originals.
    for row in chance.sample(rows, 60):
        extra_rows += [row] * chance.randrange(4)
        extra_rows += [
            row | {"fare_amount": -(row["fare_amount"] or 1.0)}
        ] * chance.randrange(4)
    extra_rows += [rows[1] | {"extra": zero} for zero in (0.0, -0.0)]
    row_numbers = chance.sample(range(-(2**40), -1), len(extra_rows))
    rows += [
        row | {"source_row": row_number}
        for row, row_number in zip(extra_rows, row_numbers)
    ]


def _corrupt_legacy_records(rows, schema, chance):
    timestamp_columns = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
    excluded_columns = ("source_row", "source_file", "source_month", *timestamp_columns)
    _inject_extreme_values(
        rows,
        [field for field in schema if field.name not in excluded_columns],
        chance,
        0.1,
    )
    timestamp_cases = [
        {name: text, "source_month": 201803}
        for name in timestamp_columns
        for text in _TIME_TEXTS
    ]
    # Add a month that also has records in the current schema.
    may_timestamps = dict(
        zip(timestamp_columns, ("2025-05-02 10:00:00", "2025-05-02T10:20:00"))
    )
    timestamp_cases.append(may_timestamps | {"source_month": 202505})
    base_row = rows[0] | {"trip_distance": 1.0, "fare_amount": 5.0}
    rows += [
        base_row | overrides | {"source_row": -n}
        for n, overrides in enumerate(timestamp_cases, start=1)
    ]


def _corrupt_facts(rows, schema, chance):
    trips = list({row["trip_id"]: row for row in rows}.values())
    originals = [dict(row) for row in trips]
    fields_to_corrupt = [
        field for field in schema if field.name not in ("trip_id", "pickup_date_key")
    ]
    _inject_extreme_values(trips, fields_to_corrupt, chance, 0.04)
    for row, original in zip(trips, originals):
        row.update(
            {name: original[name] for name in schema.names[:13] if row[name] is None}
        )
    for row in chance.sample(trips, 60):
        row["pickup_date_key"] = chance.choice(_DATE_KEYS)
    for row in chance.sample(trips, len(trips) // 3):
        row.update(
            pickup_location_key=chance.choice([3, 3, 3, 4, 5, 6]),
            dropoff_location_key=chance.choice([4, 4, 4, 5, 6, 7]),
            pickup_datetime=datetime(2024, 3, 9)
            + timedelta(hours=chance.randrange(72)),
            dropoff_datetime=datetime(2024, 3, 9)
            + timedelta(hours=chance.randrange(120)),
        )
    rows[:] = trips + chance.choices(trips, k=100) + [trips[0]] * (len(trips) // 2)


def _corrupt_zones(rows, schema, chance):
    _inject_extreme_values(
        rows, [field for field in schema if field.name != "location_id"], chance, 0.2
    )
    rows[:] = [row for row in rows if row["location_id"] not in (5, 264)]
    rows += [rows[0] | {"location_id": location_id} for location_id in (-1, 0, 2**31)]


def _corrupt_zone_lines(rows, _schema, _chance):
    rows += [
        {"line_no": 1000 + n, "line_text": text} for n, text in enumerate(_ZONE_LINES)
    ]
    rows.append({"line_no": -5, "line_text": "1,a header,that looks,like data"})


def _corrupt_registry(rows, _schema, _chance):
    for index, row in enumerate(rows):
        row["location_key"] = -index


def _corrupt_counties(rows, _schema, _chance):
    rows[0]["county"] = rows[1]["borough"]
    rows.append({"borough": "", "county": "it's"})


def _corrupt_runs(rows, _schema, _chance):
    states = {202310: "failed", 202512: "Success", 202511: "it's \\ ${odd}", -1: ""}
    rows += [
        rows[0] | {"run_id": 2**40 + index, "source_month": month, "run_state": state}
        for index, (month, state) in enumerate(states.items())
    ]


_CORRUPTORS_BY_TABLE = {
    "trip_records": _corrupt_trip_records,
    "archived_trip_records": _corrupt_trip_records,
    "legacy_trip_records": _corrupt_legacy_records,
    "warehouse_trips": _corrupt_facts,
    "zone_lookup": _corrupt_zones,
    "zone_file_lines": _corrupt_zone_lines,
    "location_registry": _corrupt_registry,
    "borough_counties": _corrupt_counties,
    "load_runs": _corrupt_runs,
}
