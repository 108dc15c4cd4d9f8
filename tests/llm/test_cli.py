"""Test that each CLI command writes its operator's result and never overwrites existing output."""

import shlex

import pytest

from tripmart.llm import cli
from tripmart.llm.token_shards import read_sequences


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Run a command on the 200 documents of the smallest dataset; return its exit status."""
    data_dir = data_root / "sf0.001"

    def run_command(line):
        command, *options = shlex.split(line.format(data=data_dir, scratch=tmp_path))
        return cli.main(
            [command, f"{data_dir}/documents.parquet", f"{tmp_path}/out", *options],
            spark,
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("classify --labels {data}/labels.parquet", "predicted"),
        ("rules --labels {data}/labels.parquet", "kept"),
        ("duplicates --percent 90", "component_id"),
        ("cut-passages --min-words 50", "removed"),
        ("licenses", "mentions"),
        ("secrets --ledger {scratch}/ledger --keys source doc_id", "findings"),
        ("perplexity --train {data}/benchmark.parquet", "perplexity"),
    ],
)
def test_output_covers_every_document(spark, run, tmp_path, line, column):
    assert run(line) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").dropna(subset=["doc_id", column]).count()
        == 200
    )


def test_filter_writes_documents_unchanged(spark, run, data_root, tmp_path):
    assert run("leaks --drop --benchmark {data}/benchmark.parquet") == 0
    filtered_df = spark.read.parquet(f"{tmp_path}/out")
    assert filtered_df.exceptAll(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ).isEmpty()
    assert 180 < filtered_df.count() < 200


def test_mix_includes_only_weighted_sources(spark, run, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").first().source
    assert run(f"mix --shares {source}=2") == 0
    assert {row.source for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        source
    }


def test_shards_are_readable_and_never_overwritten(run, tmp_path, capsys):
    assert run("shards --sequence-length 512") == 0
    assert run("licenses") == 1 and "exists already" in capsys.readouterr().err
    assert {len(tokens) for tokens in read_sequences(f"{tmp_path}/out")} == {512}
