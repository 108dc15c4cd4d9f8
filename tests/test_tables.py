"""Tests for writing, validating and publishing warehouse tables."""

import shutil
from pathlib import Path

import pytest

from tests.builders import make_fact_df, make_fact_row, make_zones_df
from tests.comparison import collect_sorted_rows
from tests.faults import reopen_warehouse, stopped_at
from tripmart.errors import VerificationError
from tripmart.functions.expressions import derive_columns
from tripmart.operators.cleaning import with_pickup_month
from tripmart.operators.locations import dim_location
from tripmart.warehouse import MonthlyTable, Warehouse, database


def make_monthly_facts(spark, fare, *months):
    rows = (
        make_fact_row(fare=fare, pickup_date_key=month * 100 + 1) for month in months
    )
    return with_pickup_month(make_fact_df(spark, *rows))


def collect_monthly_fares(warehouse):
    return collect_sorted_rows(
        warehouse.fact.read().select("pickup_month", "fare_amount")
    )


def test_replace_drop_and_append_persist_after_catalog_loss(spark, warehouse):
    fact_table = warehouse.fact
    fact_table.replace_months(
        make_monthly_facts(spark, 1, 202401, 202402, 202403, 202404)
    )
    fact_table.replace_months(
        make_monthly_facts(spark, 2, 202402), months=[202402, 202403]
    )
    fact_table.drop_months([202404, 209901])
    fact_table.append(make_monthly_facts(spark, 3, 202401, 202404), [202401, 202404])

    expected = [(202401, 1), (202401, 3), (202402, 2), (202404, 3)]
    assert (
        collect_monthly_fares(warehouse)
        == collect_monthly_fares(reopen_warehouse(warehouse))
        == expected
    )
    assert fact_table.months() == {202401, 202402, 202404}


def test_load_with_row_count_mismatch_is_not_published(spark, warehouse):
    warehouse.fact.replace_months(make_monthly_facts(spark, 1, 202401))
    with pytest.raises(VerificationError):
        warehouse.fact.replace_months(
            make_monthly_facts(spark, 2, 202401, 202402), expected={202401: 1}
        )
    assert (
        collect_monthly_fares(warehouse)
        == collect_monthly_fares(reopen_warehouse(warehouse))
        == [(202401, 1)]
    )


def test_schema_evolution_adds_columns_as_null_in_existing_rows(spark, warehouse):
    warehouse.fact.replace_months(make_monthly_facts(spark, 1, 202401))
    warehouse.fact.replace_months(
        derive_columns(make_monthly_facts(spark, 1, 202402), **{"my note": "'new'"})
    )
    for handle in (warehouse, reopen_warehouse(warehouse)):
        assert collect_sorted_rows(handle.fact.read().select("my note")) == [
            ("new",),
            (None,),
        ]


def test_replaced_files_are_retained_until_manual_cleanup(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's warehouse"))
    warehouse.fact.replace_months(make_monthly_facts(spark, 1, 202401, 202402))
    warehouse.fact.replace_months(make_monthly_facts(spark, 2, 202402))
    warehouse.locations.replace(dim_location(make_zones_df(spark)))
    warehouse.locations.replace(warehouse.locations.read().filter("is_airport"))

    retired_dirs = [
        Path(directory.removeprefix("file:"))
        for directory in warehouse.retired_folders()
    ]
    assert len(retired_dirs) == 2
    for directory in retired_dirs:
        assert directory.is_relative_to(tmp_path) and any(directory.glob("*.parquet"))
        shutil.rmtree(directory)

    warehouse = reopen_warehouse(warehouse)
    assert collect_monthly_fares(warehouse) == [(202401, 1), (202402, 2)]
    assert warehouse.locations.read().count() == 2
    assert warehouse.retired_folders() == []


def test_database_name_cannot_be_reused_for_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already lies at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_recovers_from_failure_between_commit_and_catalog_update(spark, warehouse):
    warehouse.fact.replace_months(make_monthly_facts(spark, 1, 202401))
    with stopped_at(MonthlyTable, "_point"):
        warehouse.fact.replace_months(make_monthly_facts(spark, 2, 202401))

    same_catalog_warehouse = Warehouse(spark, str(warehouse.folder), warehouse.database)
    handles = (reopen_warehouse(warehouse), same_catalog_warehouse, warehouse)
    retired_dirs = {
        directory for handle in handles for directory in handle.retired_folders()
    }
    for handle in handles:
        assert collect_monthly_fares(handle) == [(202401, 2)]
        assert handle.fact.folder_of(202401) not in retired_dirs


def test_open_table_reflects_load_through_another_catalog(spark, warehouse):
    warehouse.fact.replace_months(make_monthly_facts(spark, 1, 202401))
    reopen_warehouse(warehouse).fact.replace_months(
        make_monthly_facts(spark, 2, 202401)
    )
    assert collect_monthly_fares(warehouse) == [(202401, 2)]


def test_replace_raises_for_missing_key_column(spark, warehouse):
    with pytest.raises(ValueError, match="location_key"):
        warehouse.locations.replace(make_zones_df(spark))


def test_only_scratch_databases_are_dropped(spark, warehouse, monkeypatch):
    monkeypatch.setattr(database, "_scratch_warehouses", [])
    scratch_warehouse = Warehouse.scratch(spark)
    database.drop_scratch()
    assert not spark.catalog.databaseExists(scratch_warehouse.database)
    assert spark.catalog.databaseExists(warehouse.database)
