"""End-to-end CLI tests, from landing files to an exported report."""

import shlex
from datetime import datetime

import pytest

from tests.builders import corrupt_column, file_name, write_landing_file, trip
from tripmart import cli


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write two months of landing files and provide a CLI runner that returns normalized output."""
    landing_dir = tmp_path / "landing"
    zones_path = tmp_path / "zones.csv"
    write_landing_file(landing_dir, trip(202401), trip(202401, fare_amount=-1))
    write_landing_file(landing_dir, trip(202402), trip(202402))
    zones_path.write_text("id,borough,zone,area\n1,North,Mill Lane,Boro Zone\n")

    def run_command(command, status=0):
        options = {
            "landing": f"--landing {landing_dir}",
            "zones": f"--zones {zones_path}",
        }
        command_line = command.format(**options, out=tmp_path)
        args = ["--warehouse", str(tmp_path / "warehouse"), *shlex.split(command_line)]
        assert cli.main(args, spark) == status
        captured = capsys.readouterr()
        return " ".join((captured.out + captured.err).replace("|", " ").split())

    return run_command


def test_warehouse_lifecycle(run, tmp_path):
    assert "pass --zones" in run("load {landing}", status=1)
    assert "dim_location 1" in run("bootstrap {zones}")
    assert f"{file_name(202401)} 2" in run("profile {landing}")
    assert "202401 2 2 2 1 loaded 1 1 12.5" in run("load {landing} --months 2024-01")
    assert "202402 2 2 0 0 25.0 0.0 not_loaded" in run("reconcile {landing}")

    # Simulate a corrupted download with invalid bytes.
    (tmp_path / "landing" / file_name(202403)).write_bytes(b"cut short")
    assert "202402 pending" in run(
        "backfill {landing} --first 2024-01 --last 2024-04 --dry-run"
    )
    backfill_output = run("backfill {landing} --first 2024-01 --last 2024-04")
    assert "202402 loaded 2 2 2 202403 failed 0 0 0 202404 missing" in backfill_output

    retry_output = run("retry {landing} --from-archive")
    assert all(
        text in retry_output for text in ("202402 success kept", "202403 failed failed")
    )
    assert "1 1 12.5 12.5" in run("reprocess")
    assert "202402 2 2 0 0.0" in run("repair")
    assert "202401 bad_fare 1" in run("quarantine {landing} --months 2024-01")
    assert "2 2 2 0 0" in run("compare-copies {landing} --months 2024-01")
    assert "fk_dropoff_location 0" in run("audit")
    assert "dim_location 2" in run("update-zones {out}/zones.csv")
    assert "updated 1" in run("refresh-summary {landing} --months 2024-02")
    assert "2 days added" in run("extend-calendar --days 2030-12-30 2031-01-02")
    assert "Mill Lane North 3 37.5 100.0" in run("report executive_zones")
    assert "vw_payment_analysis 1 3" in run("publish")
    assert "13 Vendor Performance" in run("export {out}/report --format csv")

    run("report trip_metrics --output {out}/metrics")
    assert any((tmp_path / "metrics").glob("*.parquet"))
    assert "staging_" not in run("purge-staging")
    assert "fact_trips emptied 3 0" in run("reset --yes")
    assert "pickup_month=202402" in run("retired")


# A corrupt fare column fails the initial scan; a corrupt tip column fails only on write.
@pytest.mark.parametrize("column", ["fare_amount", "tip_amount"])
def test_corrupt_parquet_page_fails_only_affected_month(run, tmp_path, column):
    corrupt_column(tmp_path / "landing" / file_name(202401), column)
    backfill_output = run("backfill {landing} {zones} --first 2024-01 --last 2024-03")
    assert "202401 failed 0 0 0 202402 loaded 2 2 2 202403 missing" in backfill_output

    write_landing_file(tmp_path / "landing", trip(202403))
    retry_output = run("retry {landing}")
    assert "202401 failed failed 0 0" in retry_output
    assert "202403 failed reloaded 0 1" in retry_output

    write_landing_file(tmp_path / "landing", trip(202401))
    assert "202401 failed reloaded 0 1" in run("retry {landing}")


def test_streams_populate_target_tables(run, tmp_path):
    run("stream {landing} {zones}")
    assert "3 20240115 20240215" in run("report fact_coverage")
    for table in ("zone_demand", "borough_revenue", "file_quality"):
        run(f"stream {{landing}} --into {table}")
        assert any((tmp_path / "warehouse" / table).rglob("*.parquet"))


def test_delivery_checks_late_trips_and_migration(run, tmp_path):
    write_landing_file(tmp_path / "landing", trip(202403, pickup=datetime(2024, 2, 2)))
    assert "current 202401 fare_amount double 2 0 0 2 -1.0 12.5" in run(
        "stage {landing}"
    )
    assert "0 1 2 202402 202402" in run("repeats {landing}")
    assert "1 202401 NULL 1.0" in run("reversals {landing}")
    assert "202402 2 0 1 25.0 0.0 12.5 12.5" in run("overstated {landing}")
    run("load {landing} {zones} --batch-months 2")
    assert "202402 2 1 0 1 3 37.5" in run("load-late {landing}")
    assert "migrated 4" in run("migrate {out}/keyed")


def test_reset_requires_confirmation():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["--warehouse", "anywhere", "reset"])
