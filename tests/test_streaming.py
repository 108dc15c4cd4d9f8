"""Tests for streaming jobs with out-of-order data, small batches, restarts and redelivery."""

import os
import random
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import make_raw_trips_df, file_name, write_landing_file, trip
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.faults import reopen_warehouse, stopped_at
from tripmart.plans.check_sql import WIDE_FACT_ROWS
from tripmart.plans.maintenance import reset_warehouse
from tripmart.plans.run_log import last_states
from tripmart.schemas import DROPOFF, LOAD_RUNS, PICKUP, TRIP_COLUMNS, ZONE_DEMAND
from tripmart.sources.dataset import Dataset
from tripmart.sources.records import conform
from tripmart.streaming import check_sql, ingest, totals
from tripmart.streaming.landing import LandingFeed
from tripmart.streaming.source import RecordFeed

STRING_TIMESTAMP_COLUMNS = TRIP_COLUMNS | {PICKUP: "string", DROPOFF: "string"}
COLUMNS_WITHOUT_FARE = {
    name: dtype for name, dtype in TRIP_COLUMNS.items() if name != "fare_amount"
}


@pytest.fixture
def run_roughly(spark, warehouse, hostile_data_dir, tmp_path):
    """Return a runner that streams three random splits and injects one failure before a commit."""
    table = pq.read_table(f"{hostile_data_dir}/trip_records.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    source_dir = tmp_path / "records"
    source_dir.mkdir()

    def write_split(split):
        pq.write_table(
            table.take(shuffled_indices[split::3]), source_dir / f"{split}.parquet"
        )

    def run(start_query, sink_owner, sink_name):
        feed = RecordFeed(spark, str(source_dir), {"maxFilesPerTrigger": "1"})
        write_split(0)
        start_query(warehouse, feed).awaitTermination()
        write_split(1)
        write_split(2)
        with stopped_at(sink_owner, sink_name, after=True):
            start_query(warehouse, feed).awaitTermination()
        reopened_warehouse = reopen_warehouse(warehouse)
        start_query(reopened_warehouse, feed).awaitTermination()

        idle_query = start_query(reopened_warehouse, feed)
        idle_query.awaitTermination()
        assert not any(progress.numInputRows for progress in idle_query.recentProgress)
        return reopened_warehouse

    return run


def test_ingest_writes_each_record_exactly_once(run_roughly, hostile_data_dir):
    warehouse = run_roughly(ingest.ingest_trips, ingest, "append_new_trips")
    fact_df = warehouse.fact.read()
    locations_df = warehouse.locations.read()
    assert_matches_sql(fact_df.drop("loaded_at"), WIDE_FACT_ROWS, hostile_data_dir)

    routes = fact_df.select("pickup_location_key", "dropoff_location_key").collect()
    location_keys = {key for route in routes for key in route} - {-1, 264, 265}
    assert [row[0] for row in collect_sorted_rows(locations_df)] == sorted(
        location_keys
    )


def test_zone_demand_counts_each_record_exactly_once(run_roughly, hostile_data_dir):
    warehouse = run_roughly(totals.track_zone_demand, totals.RunningTotals, "add")
    assert_matches_sql(
        totals.zone_demand(warehouse), check_sql.ZONE_DEMAND, hostile_data_dir
    )


def test_borough_revenue_counts_each_record_exactly_once(
    spark, run_roughly, hostile_data_dir
):
    def start_query(warehouse, feed):
        zones_df = Dataset(spark, hostile_data_dir).zones()
        return totals.track_borough_revenue(warehouse, feed, zones_df)

    revenue_df = totals.borough_revenue(
        run_roughly(start_query, totals.RunningTotals, "add")
    )
    assert_matches_sql(revenue_df, check_sql.BOROUGH_REVENUE, hostile_data_dir)


def test_file_quality_counts_each_record_exactly_once(run_roughly, hostile_data_dir):
    warehouse = run_roughly(totals.track_file_quality, totals.RunningTotals, "add")
    assert_matches_sql(
        totals.file_quality(warehouse), check_sql.FILE_QUALITY, hostile_data_dir
    )


def test_replay_completes_partially_written_batch_without_duplicates(spark, warehouse):
    batch_df = conform(
        make_raw_trips_df(spark, trip(202401), trip(202401), trip(202402))
    )
    for records_df in (batch_df.filter("source_row = 0"), batch_df, batch_df):
        ingest.append_new_trips(warehouse, records_df)
    assert collect_sorted_rows(warehouse.fact.read().select("source_row")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_ingest_derives_lineage_from_landing_file_names(spark, warehouse, tmp_path):
    def run_stream():
        ingest.ingest_trips(
            warehouse, LandingFeed(spark, str(tmp_path))
        ).awaitTermination()
        return [
            row[0]
            for row in collect_sorted_rows(warehouse.fact.read().select("trip_id"))
        ]

    write_landing_file(tmp_path, trip(202401, fare_amount=0), trip(202401))
    write_landing_file(tmp_path, trip(202402), part="a.parquet")
    assert len(run_stream()) == 2
    write_landing_file(tmp_path, trip(202402), part="b.parquet")
    assert run_stream() == [
        "current:green_tripdata_2024-01.parquet:1",
        "current:green_tripdata_2024-02.parquet/a.parquet:0",
        "current:green_tripdata_2024-02.parquet/b.parquet:0",
    ]


def test_late_file_with_an_old_modification_time_is_still_read(
    spark, warehouse, tmp_path
):
    def run_stream():
        feed = LandingFeed(spark, str(tmp_path))
        totals.track_file_quality(warehouse, feed).awaitTermination()

    write_landing_file(tmp_path, trip(202402))
    run_stream()
    write_landing_file(tmp_path, trip(202401))
    os.utime(tmp_path / file_name(202401), (1, 1))
    run_stream()
    assert totals.file_quality(warehouse).count() == 2


def test_running_stream_picks_up_new_and_corrected_files(warehouse, tmp_path):
    def wait_for(months):
        deadline = time.monotonic() + 120
        while warehouse.fact.months() != months:
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)

    write_landing_file(tmp_path, trip(202401))
    write_landing_file(tmp_path, trip(202403), columns=COLUMNS_WITHOUT_FARE)
    query = ingest.watch_landing(warehouse, str(tmp_path), every="1 second")
    try:
        wait_for({202401})
        write_landing_file(tmp_path, trip(202402))
        wait_for({202401, 202402})
        write_landing_file(tmp_path, trip(202403))
        wait_for({202401, 202402, 202403})
    finally:
        query.stop()


def test_invalid_files_are_logged_once_and_loaded_when_corrected(warehouse, tmp_path):
    def run_stream():
        ingest.watch_landing(warehouse, str(tmp_path)).awaitTermination()
        return {
            row[0]: row[1:3]
            for row in collect_sorted_rows(ingest.landing_report(warehouse))
        }

    def write_with_string_timestamps(month, dropoff):
        timestamps = {PICKUP: f"2018-{month % 100:02d}-01 10:00:00", DROPOFF: dropoff}
        write_landing_file(
            tmp_path, trip(month, **timestamps), columns=STRING_TIMESTAMP_COLUMNS
        )

    # All corruption is synthetic. The 202404 file has a valid footer but a corrupt page header.
    write_with_string_timestamps(201801, "2018-01-01T10:20:00")
    write_with_string_timestamps(201802, "soon")
    write_landing_file(tmp_path, trip(202401))
    write_landing_file(tmp_path, trip(202402), columns=COLUMNS_WITHOUT_FARE)
    (tmp_path / file_name(202403)).write_bytes(b"cut short")
    valid_bytes = (tmp_path / file_name(202401)).read_bytes()
    (tmp_path / file_name(202404)).write_bytes(
        valid_bytes[:4] + b"\xff" * 20 + valid_bytes[24:]
    )
    (tmp_path / file_name(202413)).write_bytes(valid_bytes)

    expected = {
        201801: ("loaded", 1),
        201802: ("bad_timestamp", 0),
        202401: ("loaded", 1),
        202402: ("missing_column", 0),
        202403: ("unreadable", 0),
        202404: ("unreadable", 0),
    }
    assert run_stream() == run_stream() == expected
    assert warehouse.table(LOAD_RUNS).read().count() == len(expected)
    write_landing_file(tmp_path, trip(202402), trip(202402))
    assert run_stream() == expected | {202402: ("loaded", 2)}


def test_interrupted_batch_is_replayed_with_same_files(spark, warehouse, tmp_path):
    def run_stream():
        totals.track_zone_demand(
            warehouse, LandingFeed(spark, str(tmp_path))
        ).awaitTermination()

    write_landing_file(tmp_path, trip(), part="a.parquet")
    with stopped_at(totals.RunningTotals, "add", after=True):
        run_stream()
    write_landing_file(tmp_path, trip(), part="b.parquet")
    run_stream()
    assert [row.trips for row in totals.zone_demand(warehouse).collect()] == [2]


def test_stream_reloads_fact_table_after_reset(warehouse, tmp_path):
    write_landing_file(tmp_path, trip(202401))
    ingest.watch_landing(warehouse, str(tmp_path)).awaitTermination()
    reset_warehouse(warehouse)
    assert last_states(warehouse) == {202401: "queued"}
    ingest.watch_landing(warehouse, str(tmp_path)).awaitTermination()
    assert (last_states(warehouse), warehouse.fact.read().count()) == (
        {202401: "success"},
        1,
    )


def test_micro_batch_rewrites_only_affected_date_partitions(spark, warehouse, tmp_path):
    def ingest_and_list_files(part, *days):
        write_landing_file(
            tmp_path, *(trip(pickup=datetime(2024, 1, day)) for day in days), part=part
        )
        totals.track_zone_demand(
            warehouse, LandingFeed(spark, str(tmp_path))
        ).awaitTermination()
        return set(warehouse.table(ZONE_DEMAND).read().inputFiles())

    before = ingest_and_list_files("a.parquet", 1, 2, 3)
    after = ingest_and_list_files("b.parquet", 2)
    assert len(before & after) == 2
    assert all("=20240102/" in path for path in before ^ after)


def test_new_months_skip_deduplication_join(spark, warehouse, monkeypatch):
    batch_df = conform(make_raw_trips_df(spark, trip(202401), trip(202402)))
    ingest.append_new_trips(warehouse, batch_df.filter("source_month = 202401"))
    written_dfs = []
    monkeypatch.setattr(warehouse.fact, "replace_months", written_dfs.append)
    ingest.append_new_trips(warehouse, batch_df)
    assert ["Join" in df._jdf.queryExecution().toString() for df in written_dfs] == [
        False
    ]
