"""Tests for reading landing files, archives and zone lookup files from disk."""

from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import make_raw_trips_df, file_name, write_landing_file, trip
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripmart.errors import InvalidInputError
from tripmart.folders import Folder
from tripmart.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from tripmart.sources import archive, queries, records
from tripmart.sources.landing import read_landing, scan_landing
from tripmart.sources.zone_csv import parse_zone_lines, read_zone_lookup

STRING_TIMESTAMPS = {PICKUP: "2018-03-11T02:30:00", DROPOFF: "2018-03-11 02:50:00"}
LEGACY_COLUMN_TYPES = {
    **dict.fromkeys(
        ("fare_amount", "trip_distance", "VendorID", "PULocationID"), "double"
    ),
    **dict.fromkeys(
        ("DOLocationID", "RatecodeID", "passenger_count", "payment_type"), "int"
    ),
    **dict.fromkeys((*STRING_TIMESTAMPS, "meter_note"), "string"),
    "ehail_fee": "void",
}


def test_conform_handles_schema_drift_and_preserves_lineage(spark, tmp_path):
    write_landing_file(
        tmp_path,
        trip(201803, vendorid=2.9, **STRING_TIMESTAMPS),
        columns=LEGACY_COLUMN_TYPES,
    )
    write_landing_file(tmp_path, trip(202401), trip(202401))
    write_landing_file(tmp_path, trip(202402), part="a.parquet")
    write_landing_file(tmp_path, trip(202402), part="b.parquet")
    (tmp_path / "notes.txt").touch()

    raw_dfs = read_landing(spark, str(tmp_path))
    conformed_df = records.conform_all(raw_dfs)

    assert len(raw_dfs) == 2
    assert collect_sorted_rows(
        conformed_df.select("source_month", "source_file", "source_row", "layout")
    ) == [
        (201803, file_name(201803), 0, "legacy"),
        (202401, file_name(202401), 0, "current"),
        (202401, file_name(202401), 1, "current"),
        (202402, f"{file_name(202402)}/a.parquet", 0, "current"),
        (202402, f"{file_name(202402)}/b.parquet", 0, "current"),
    ]
    legacy_row = conformed_df.filter("layout = 'legacy'").first()
    assert (
        legacy_row.vendorid,
        legacy_row.trip_type,
        legacy_row.tip_amount,
        legacy_row.ehail_fee,
    ) == (2, -1, 0, None)
    assert legacy_row[PICKUP] == datetime(2018, 3, 11, 2, 30)


def test_timezone_aware_timestamps_are_read_as_naive_utc(spark, tmp_path):
    pickup_time = datetime(2024, 11, 3, 6, 30, 0, 123456)
    tz_aware_columns = TRIP_COLUMNS | {PICKUP: "timestamp", DROPOFF: "timestamp"}
    write_landing_file(
        tmp_path,
        trip(202411, pickup=pickup_time.replace(tzinfo=timezone.utc)),
        columns=tz_aware_columns,
    )
    assert (
        records.conform_all(read_landing(spark, str(tmp_path))).first()[PICKUP]
        == pickup_time
    )


def test_invalid_files_are_reported_on_scan_and_raise_on_read(spark, tmp_path):
    write_landing_file(tmp_path, trip(202401))
    write_landing_file(tmp_path, trip(202402), columns={PICKUP: "timestamp_ntz"})
    # Simulate a corrupted download.
    (tmp_path / file_name(202403)).write_bytes(b"not a Parquet file")

    landing = scan_landing(spark, str(tmp_path))
    assert (landing.months, set(landing.broken)) == ({202401}, {202402, 202403})
    assert len(read_landing(spark, str(tmp_path), [202401])) == 1
    for month, expected_error in (
        (202402, "fare_amount"),
        (202403, "unusable"),
        (202404, "no trip"),
    ):
        with pytest.raises(InvalidInputError, match=expected_error):
            read_landing(spark, str(tmp_path), [202401, month])


def test_requested_months_must_exist(spark, typical_data):
    trips_df = queries.read_trip_files(spark, typical_data, [201801, 202405])
    assert collect_sorted_rows(trips_df.select("source_month").distinct()) == [
        (201801,),
        (202405,),
    ]
    with pytest.raises(InvalidInputError, match="190001"):
        queries.read_trip_files(spark, typical_data, [202405, 190001])


def test_profile_requires_only_pickup_column(spark):
    raw_df = make_raw_trips_df(spark, trip())
    assert records.profile([raw_df.drop("fare_amount")]).first().record_count == 1
    with pytest.raises(InvalidInputError, match=PICKUP):
        records.profile([raw_df.drop(PICKUP)])


def test_latest_complete_archive_takes_precedence_over_older_archives_and_landing(
    spark, tmp_path
):
    def archive_trips(day, *trips):
        archive.write_archive(
            [make_raw_trips_df(spark, *trips)], str(tmp_path), datetime(2024, 6, day)
        )

    archive_trips(1, trip(202401, fare_amount=1), trip(202402, fare_amount=1))
    archive_trips(2, trip(202401, fare_amount=2))
    with stopped_at(Folder, "write_text"):
        archive_trips(3, trip(202401, fare_amount=3))
    landed_df = records.conform(make_raw_trips_df(spark, trip(202401), trip(202403)))

    result_df = archive.prefer_archived(
        archive.read_archive(spark, str(tmp_path)), landed_df
    )

    assert collect_sorted_rows(
        result_df.select("source_month", "origin", "fare_amount")
    ) == [
        (202401, "archive", 2),
        (202402, "archive", 1),
        (202403, "landed", 12.5),
    ]
    assert all(".zstd." in path.name for path in tmp_path.rglob("*.parquet"))
    assert archive.read_archive(spark, str(tmp_path), [202402]).count() == 1
    assert archive.read_archive(spark, str(tmp_path), [202403]).isEmpty()


def test_zone_lookup_preserves_text_and_rejects_malformed_lines(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('id,borough,zone,area\n1,"N/A","Quay, ""Old""",\n')
    assert collect_sorted_rows(read_zone_lookup(spark, str(path))) == [
        (1, "N/A", 'Quay, "Old"', None)
    ]

    path.write_text("id,borough,zone,area\nnone,a,b,c\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_zone_lookup(spark, str(path)).collect()


def test_malformed_zone_lines_are_flagged_and_not_repaired(spark):
    valid_lines = ['1,"North, Upper","The ""Mill""",N/A', '"2",,"",x']
    malformed_lines = ["3,a,b", "3,a,b,c,d", "x,a,b,c", '3,"a,b,c', '3,a"b,c,d']
    lines_df = spark.createDataFrame(
        list(enumerate(["id,borough,zone,area", "", *valid_lines, *malformed_lines])),
        ["line_no", "line_text"],
    )
    assert [row[1:] for row in collect_sorted_rows(parse_zone_lines(lines_df))] == [
        (1, "North, Upper", 'The "Mill"', "N/A", True),
        (2, None, None, "x", True),
        *[(None, None, None, None, False)] * len(malformed_lines),
    ]
