"""Tests for the query plan properties needed to scale to large tables."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from statistics import median_low
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.builders import make_fact_df, make_df, make_fact_row, make_zones_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tripmart import cli, session
from tripmart.operators import cleaning
from tripmart.operators.combining import materialize_lookup
from tripmart.operators.ranking import lower_medians, with_ordinal
from tripmart.operators.star import Star, SummarizedStar
from tripmart.plans.fact_writing import LoadInventory, write_fact
from tripmart.plans.staging import read_staged, stage_trips
from tripmart.quality import check_sql, delivery_checks
from tripmart.quality.column_profiles import profile_columns
from tripmart.reports import geography, trends, views
from tripmart.schemas import PICKUP
from tripmart.sources.dataset import Dataset
from tripmart.sources.records import conform

LAZY_REPORTS = [
    f for f in cli.REPORTS.values() if f.__module__.startswith("tripmart.reports")
]
NOON_PICKUP_EXPR = f"TIMESTAMP_NTZ '2024-01-15 12:00:00' AS {PICKUP}"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_task_session(spark):
    """Temporarily configure Spark to run each stage of a small job as a single task."""
    overrides = {
        "spark.sql.files.openCostInBytes": "128m",
        "spark.sql.shuffle.partitions": "1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def data(spark, typical_data):
    return Dataset(spark, typical_data)


@pytest.mark.parametrize("report", LAZY_REPORTS)
def test_report_scans_fact_table_once_without_python_udfs_or_cross_joins(
    data, plan_of, report
):
    plan = plan_of(report(data.star()), "formatted")
    assert plan.count("warehouse_trips.parquet") == 1
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_reports_use_column_pruning_and_predicate_pushdown(data, plan_of):
    plan = plan_of(geography.top_dropoff_zones(data.star()), "formatted")
    assert "struct<dropoff_location_key:bigint,fare_amount:decimal(10,2)>" in plan
    assert "GreaterThan(dropoff_location_key,0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_unique_ids_option_skips_deduplication_and_preserves_totals(spark, plan_of):
    fact_df = make_fact_df(
        spark, make_fact_row(1), make_fact_row(1), make_fact_row(2, fare=3)
    )
    zones_df = make_zones_df(spark)
    key = "pickup_location_key"
    unique_id_star = Star.of(fact_df, zones_df, unique_ids=True)
    assert "trip_id" not in plan_of(unique_id_star.totals(key))
    assert "Exchange" not in plan_of(unique_id_star.trips(key))
    for star in (
        unique_id_star,
        SummarizedStar(unique_id_star, [[key], ["vendor_key"]]),
    ):
        assert collect_sorted_rows(star.totals(key)) == collect_sorted_rows(
            Star.of(fact_df, zones_df).totals(key)
        )


def test_orphans_are_counted_without_shuffling_facts(data, plan_of):
    assert "hashpartitioning" not in plan_of(views.vw_data_quality_orphans(data.star()))


def test_year_filter_prunes_partitions(spark, warehouse, plan_of):
    warehouse.import_fact(
        make_fact_df(spark, make_fact_row(), make_fact_row(pickup_date_key=20230101))
    )
    star = Star.of(warehouse.fact.read(), make_zones_df(spark))
    plan = plan_of(trends.daily_trends(star, 2024), "formatted")
    assert "pickup_month=202401" in plan and "pickup_month=202301" not in plan


def test_cleaning_avoids_shuffle_and_stays_under_jit_method_size_limit(data, plan_of):
    assert "Exchange" not in plan_of(cleaning.build_fact_wide(data.records()))
    generated_code = plan_of(cleaning.build_fact(data.records()), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize("copies", [1, 40])
def test_facts_are_written_without_a_shuffle_at_any_size(
    data, warehouse, plan_of, copies
):
    records_df = conform(data.spark.read.parquet(*[data.path("trip_records")] * copies))
    with mock.patch.object(warehouse.fact, "write", plan_of):
        assert "Exchange" not in write_fact(
            warehouse, records_df, LoadInventory(records_df).stock
        )


def test_staging_writes_month_partitions_before_input_is_exhausted(
    spark, warehouse, tmp_path
):
    def generate_records(_):
        yield from ((row, "year", 202401 + row % 12, None) for row in range(50_000))
        deadline = time.monotonic() + 10
        while (partition_count := len(list(tmp_path.rglob("source_month=*")))) < 12:
            if time.monotonic() > deadline:
                break
            time.sleep(0.1)
        yield 50_000, "year", 202401, partition_count

    schema = "source_row long, source_file string, source_month int, months_begun int"
    records_rdd = spark.sparkContext.range(1, numSlices=1).flatMap(generate_records)
    stage_trips(
        warehouse,
        [spark.createDataFrame(records_rdd, schema).selectExpr("*", NOON_PICKUP_EXPR)],
    )
    (staged_df,) = read_staged(warehouse)
    assert collect_sorted_rows(
        staged_df.selectExpr("count(*)", "max(months_begun)")
    ) == [(50_001, 12)]


def test_concurrent_write_completes_after_unsorted_writes_context_exits(
    spark, tmp_path
):
    planned_marker, exit_marker, output_dir = (
        tmp_path / name for name in ("planned", "ended", "table")
    )
    rows = [(number, number % 3) for number in range(9)]

    def wait_for(marker):
        deadline = time.monotonic() + 60
        while not marker.exists():
            if time.monotonic() > deadline:
                raise TimeoutError(marker)
            time.sleep(0.05)

    def get_delayed_rows(_):
        planned_marker.touch()
        wait_for(exit_marker)
        return rows

    delayed_rdd = spark.sparkContext.range(1, numSlices=1).flatMap(get_delayed_rows)
    writer = (
        spark.createDataFrame(delayed_rdd, "number int, part int").repartition(1).write
    )
    with (
        session.session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "0"),
        ThreadPoolExecutor(1) as pool,
    ):
        with session.unsorted_writes(spark):
            write_future = pool.submit(
                writer.parquet, str(output_dir), partitionBy="part"
            )
            wait_for(planned_marker)
        exit_marker.touch()
        write_future.result()
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == rows


def test_large_month_is_profiled_in_parallel(spark, warehouse, one_task_session):
    num_rows = 1_500_000
    base_exprs = (
        "id AS source_row",
        "'month' AS source_file",
        "202401 AS source_month",
        NOON_PICKUP_EXPR,
    )
    hash_exprs = (f"xxhash64(id, '{name}') AS {name}" for name in "abc")
    stage_trips(
        warehouse,
        [spark.range(num_rows, numPartitions=1).selectExpr(*base_exprs, *hash_exprs)],
    )
    (staged_file,) = read_staged(warehouse)[0].inputFiles()

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        profile_df = profile_columns(iter(read_staged(warehouse)))
        actual = collect_sorted_rows(
            profile_df.select("column_name", "records", "distinct_values")
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert actual == [
        *((name, num_rows, num_rows) for name in "abc"),
        (PICKUP, num_rows, 1),
    ]

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("profile"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    # Both the partial and final aggregations of the value counts run across multiple tasks.
    assert (
        len(
            {
                stage.stageId
                for stage in stages
                if stage and stage.numCompletedTasks >= 3
            }
        )
        == 2
    )
    assert pq.read_metadata(staged_file).num_row_groups >= 3


def test_compare_file_copies_shuffles_records_once(data, plan_of):
    archived_df = data.table("archived_trip_records")
    landed_df = data.table("trip_records")
    plan = plan_of(delivery_checks.compare_file_copies(archived_df, landed_df))
    assert len(re.findall("Exchange hashpartitioning.*fare_amount", plan)) == 1


@pytest.mark.parametrize(
    "check", [delivery_checks.repeated_records, delivery_checks.overstated_revenue]
)
def test_full_records_are_filtered_by_digest_before_shuffle(data, plan_of, check):
    plan = plan_of(check(data.table("trip_records"), numbered_on_arrival=True))
    _, upstream_plan = re.split("Exchange hashpartitioning.*tip_amount", plan)
    assert re.search("BroadcastHashJoin .*digest.*LeftSemi", upstream_plan)


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of):
    for max_cells, expect_broadcast in ((10, True), (9, False)):
        plan = plan_of(materialize_lookup(spark.range(10), max_cells), "extended")
        assert ("strategy=broadcast" in plan) is expect_broadcast


def test_blockwise_row_numbers_and_medians_are_exact_for_skewed_keys(spark):
    rng = random.Random(5)
    positions = rng.sample(range(-500, 500), 300) + [-(2**63), 2**63 - 1]
    positions += rng.sample(range(2**30, 2**36), 100)
    rows = [
        {"key": rng.choice("aaabc"), "position": n, "value": n % 9} for n in positions
    ]
    df = make_df(spark, {"key": "string", "position": "bigint", "value": "int"}, rows)
    groups = {
        key: sorted(row["position"] for row in rows if row["key"] == key)
        for key in "abc"
    }

    assert collect_sorted_rows(
        with_ordinal(df, ["key"], "position", block_bits=4).drop("value")
    ) == [
        (key, position, ordinal)
        for key, members in groups.items()
        for ordinal, position in enumerate(members, start=1)
    ]
    assert collect_sorted_rows(lower_medians(df, ["key"], "value")) == [
        (key, len(members), median_low(n % 9 for n in members))
        for key, members in groups.items()
    ]


@pytest.mark.parametrize("block_bits", [0, 62])
def test_reversal_pairs_do_not_depend_on_the_block_size(
    spark, hostile_data_dir, block_bits
):
    records_df = Dataset(spark, hostile_data_dir).table("trip_records")
    pairs_df = delivery_checks.fare_reversals(
        records_df, numbered_on_arrival=True, block_bits=block_bits
    )
    actual_df = pairs_df.drop("reversal_file", "original_file")
    assert_matches_sql(actual_df, check_sql.FARE_REVERSALS, hostile_data_dir)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_scratch_path(
        spark, "anything"
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(mock_spark)
