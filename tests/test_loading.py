"""Tests for load job idempotency, failure recovery and input validation."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    make_raw_trips_df,
    make_fact_df,
    make_fact_row,
    trip,
    make_zones_df,
)
from tests.comparison import collect_sorted_rows
from tests.faults import reopen_warehouse, stopped_at
from tripmart.errors import InvalidInputError, VerificationError
from tripmart.functions.expressions import derive_columns
from tripmart.operators.months import month_range, monthly_counts
from tripmart.plans import loading, staging
from tripmart.plans.run_log import last_states
from tripmart.schemas import DROPOFF, LOAD_RUNS, PICKUP
from tripmart.sources.archive import read_archive
from tripmart.sources.records import conform
from tripmart.warehouse import MonthlyTable


def sizes(warehouse):
    return monthly_counts(warehouse.fact.read(), "pickup_month")


def column(summary_df, column_name):
    return {row[0]: row[column_name] for row in summary_df.collect()}


def load(warehouse, *trips, **options):
    spark = warehouse.spark
    return loading.load_months(
        warehouse, [make_raw_trips_df(spark, *trips)], make_zones_df(spark), **options
    )


def make_legacy_records(spark, dropoffs_by_month):
    """Build one legacy record (string timestamps) per month. Malformed timestamps are synthetic."""
    records = (
        trip(
            month,
            **{
                PICKUP: f"{month // 100}-{month % 100:02d}-01 10:00:00",
                DROPOFF: dropoff,
            },
        )
        for month, dropoff in dropoffs_by_month.items()
    )
    return make_raw_trips_df(spark, *records, **{PICKUP: "string", DROPOFF: "string"})


def test_monthly_load_runs_all_steps_and_skips_loaded_months(
    spark, warehouse, tmp_path
):
    trips = (trip(202401), trip(202401), trip(202401, fare_amount=0))
    assert collect_sorted_rows(load(warehouse, *trips)) == [
        (202401, 3, 3, 3, 2, "loaded", 2, 2, 25.0)
    ]
    initial_files = warehouse.fact.read().inputFiles()

    rerun_summary_df = load(warehouse, *trips, trip(202401, pulocationid=300))

    assert collect_sorted_rows(rerun_summary_df) == [
        (202401, 4, 4, 4, 3, "skipped", 0, 2, 25.0)
    ]
    assert warehouse.fact.read().inputFiles() == initial_files
    assert warehouse.locations.read().filter("zone_name = 'Zone 300'").count() == 1
    assert read_archive(spark, warehouse.archive_folder).count() == 3 + 4
    assert staging.staged_counts(warehouse) == {}
    assert not any(tmp_path.glob("warehouse/staging*/**/*.parquet"))


def test_monthly_load_continues_when_archiving_fails(warehouse):
    Path(warehouse.archive_folder.removeprefix("file:")).touch()
    assert collect_sorted_rows(load(warehouse, trip())) == [
        (202401, 1, 1, 0, 1, "loaded", 1, 1, 12.5)
    ]


def test_monthly_load_rejects_invalid_input_before_writing(spark, warehouse):
    valid_df = make_raw_trips_df(spark, trip())
    zones_df = make_zones_df(spark)
    for deliveries, months in (
        ([valid_df.drop("vendorid")], None),
        ([valid_df, make_legacy_records(spark, {201801: "soon"})], None),
        ([valid_df], [202401, 202402]),
    ):
        with pytest.raises(InvalidInputError):
            loading.load_months(warehouse, deliveries, zones_df, months)
    assert warehouse.folder.names() == []


def test_transforms_may_add_columns_but_not_drop_rows(warehouse):
    load(
        warehouse,
        trip(202401),
        transforms=[lambda df: derive_columns(df, twice="2 * fare_amount")],
    )
    assert warehouse.fact.read().first().twice == 25
    with pytest.raises(VerificationError):
        load(warehouse, trip(202402), transforms=[lambda df: df.filter("false")])
    assert sizes(warehouse) == {202401: 1}


def test_interrupted_load_is_logged_retains_staging_and_is_retried(spark, warehouse):
    trips = (trip(202401), trip(202401), trip(202402))
    for _ in range(2):
        with stopped_at(loading, "write_fact"):
            load(warehouse, *trips)
    warehouse = reopen_warehouse(warehouse)
    assert sizes(warehouse) == {}
    assert staging.staged_counts(warehouse) == {202401: 2, 202402: 1}

    january_deliveries = [make_raw_trips_df(spark, *trips[:2])]
    actions = [
        column(loading.retry_failed(warehouse, january_deliveries), "action")
        for _ in range(2)
    ]

    assert actions == [
        {202401: "reloaded", 202402: "missing"},
        {202401: "kept", 202402: "missing"},
    ]
    assert sizes(warehouse) == {202401: 2}
    log_rows = collect_sorted_rows(
        warehouse.table(LOAD_RUNS).read().filter("source_month = 202401")
    )
    assert [row[2:5] for row in log_rows] == [
        (1, "failed", "write"),
        (2, "failed", "write"),
        (3, "success", "end"),
    ]


def test_retry_logs_success_only_after_its_rows_are_published(spark, warehouse):
    with stopped_at(loading, "write_fact"):
        load(warehouse, trip())
    warehouse.import_fact(make_fact_df(spark, make_fact_row()))
    complete_deliveries = [make_raw_trips_df(spark, trip(), trip())]

    with stopped_at(MonthlyTable, "publish"):
        loading.retry_failed(warehouse, complete_deliveries)
    assert (last_states(warehouse), sizes(warehouse)) == (
        {202401: "failed"},
        {202401: 1},
    )

    loading.retry_failed(warehouse, complete_deliveries)
    assert (last_states(warehouse), sizes(warehouse)) == (
        {202401: "success"},
        {202401: 2},
    )


def test_backfill_continues_after_failed_months_and_is_idempotent(spark, warehouse):
    warehouse.import_fact(make_fact_df(spark, make_fact_row(pickup_date_key=20180405)))
    deliveries = [
        make_legacy_records(
            spark, {201801: "2018-01-01T10:20:00", 201802: "2018-02-30 10:20:00"}
        ),
        make_raw_trips_df(
            spark,
            trip(201802, pulocationid=300),
            trip(201804),
            trip(201804),
            trip(201806),
        ),
    ]

    def run_backfill(**options):
        summary_df = loading.backfill(
            warehouse, deliveries, 201801, 201805, broken=[201805], **options
        )
        return [row.status for row in summary_df.collect()]

    assert run_backfill(dry_run=True) == [
        "pending",
        "failed",
        "missing",
        "skipped",
        "failed",
    ]
    assert warehouse.folder.names() == ["fact_trips"] and sizes(warehouse) == {
        201804: 1
    }
    assert run_backfill() == ["loaded", "failed", "missing", "skipped", "failed"]
    assert run_backfill() == ["skipped", "failed", "missing", "skipped", "failed"]
    assert sizes(warehouse) == {201801: 1, 201804: 1}
    assert run_backfill(replace=True) == [
        "loaded",
        "failed",
        "missing",
        "loaded",
        "failed",
    ]
    assert sizes(warehouse) == {201801: 1, 201804: 2}
    assert warehouse.locations.read().filter("location_key = 300").isEmpty()


@pytest.mark.parametrize("job", [loading.backfill, loading.load_months])
def test_interrupted_job_preserves_committed_batches(spark, warehouse, job):
    deliveries = [make_raw_trips_df(spark, *map(trip, month_range(202401, 202404)))]
    job_args = (202401, 202404) if job is loading.backfill else (make_zones_df(spark),)

    def fail_on_march(df):
        return df.filter(
            "assert_true(pickup_month <> 202403, 'lost the cluster') IS NULL"
        )

    with pytest.raises(Exception, match="lost the cluster"):
        job(
            warehouse, deliveries, *job_args, transforms=[fail_on_march], batch_months=2
        )
    summary_df = loading.backfill(
        reopen_warehouse(warehouse), deliveries, 202401, 202404
    )

    assert [row.status for row in summary_df.collect()] == [
        "skipped",
        "skipped",
        "loaded",
        "loaded",
    ]
    assert {row.fact_rows for row in summary_df.collect()} == {1}


def test_month_range_spans_years_and_rejects_invalid_months():
    assert month_range(202311, 202402) == [202311, 202312, 202401, 202402]
    with pytest.raises(ValueError, match="202413"):
        month_range(202401, 202413)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_reprocessing_is_atomic_when_interrupted(spark, warehouse, after_publishing):
    date_keys = (20240101, 20240201, 20240301)
    warehouse.import_fact(
        make_fact_df(spark, *(make_fact_row(pickup_date_key=key) for key in date_keys))
    )
    old_timestamp = datetime(2024, 4, 1)
    new_timestamp = datetime(2024, 5, 1)
    snapshots_df = make_raw_trips_df(
        spark,
        *[trip(202401, archived_at=old_timestamp)] * 5,
        *[trip(202401, archived_at=new_timestamp)] * 3,
        trip(202402, archived_at=old_timestamp, fare_amount=0),
        archived_at="timestamp_ntz",
    )
    archive_df = conform(snapshots_df, keep=["archived_at"])
    counts_before = sizes(warehouse)
    counts_after = {202401: 3, 202403: 1}

    with stopped_at(MonthlyTable, "publish", after=after_publishing):
        loading.reprocess(warehouse, archive_df)
    warehouse = reopen_warehouse(warehouse)
    assert sizes(warehouse) == (counts_after if after_publishing else counts_before)

    loading.reprocess(warehouse, archive_df)
    assert sizes(warehouse) == counts_after


def test_failed_backfill_months_are_logged_and_retried_independently(spark, warehouse):
    def make_deliveries(january_dropoff):
        return [
            make_legacy_records(
                spark,
                {
                    201801: january_dropoff,
                    201802: "never",
                    201803: "2018-03-01 10:20:00",
                },
            )
        ]

    loading.backfill(
        warehouse, make_deliveries("soon"), 201801, 201805, broken=[201805]
    )
    last_tasks = dict(
        warehouse.table(LOAD_RUNS).read().select("source_month", "last_task").collect()
    )
    assert [last_tasks[month] for month in month_range(201801, 201805)] == [
        *("load_dwh", "load_dwh", "end", "extract", "validate")
    ]

    retry_summary_df = loading.retry_failed(
        warehouse, make_deliveries("2018-01-01 10:20:00"), broken=[201805]
    )
    actions = [row.action for row in retry_summary_df.collect()]
    assert actions == ["reloaded", "failed", "kept", "missing", "failed"]
    assert sizes(warehouse) == {201801: 1, 201803: 1}


def test_staging_round_trips_month_with_multiple_schemas(spark, warehouse):
    deliveries = [
        make_raw_trips_df(spark, trip(201801, extra=0.004)),
        make_raw_trips_df(spark, trip(201801, note="x"), vendorid="int", note="string"),
        make_legacy_records(spark, {201801: " "}),
    ]
    staging.stage_trips(warehouse, deliveries)
    for staged_df, raw_df in zip(
        staging.read_staged(reopen_warehouse(warehouse)), deliveries, strict=True
    ):
        assert dict(staged_df.dtypes) == dict(raw_df.dtypes)
        assert staged_df.select(raw_df.columns).collect() == raw_df.collect()
    legacy_df = spark.sql(f"SELECT {DROPOFF} FROM {warehouse.database}.staging_legacy")
    assert collect_sorted_rows(legacy_df) == [(" ",)]

    staging.stage_trips(warehouse, deliveries[1:2])
    assert [staged_df.count() for staged_df in staging.read_staged(warehouse)] == [
        0,
        1,
        0,
    ]


def test_jdbc_staging_is_idempotent(spark, tmp_path):
    # Embedded Derby runs in memory in the test JVM and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:staging;create=true"
    raw_df = make_raw_trips_df(spark, trip(202401), trip(202401), trip(202402))
    for _ in range(2):
        assert staging.stage_to_database(raw_df, url) == {202401: 2, 202402: 1}
    assert spark.read.jdbc(url, "staging_202401").count() == 2
