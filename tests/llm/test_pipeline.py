"""End-to-end tests for the corpus pipeline: each stage removes only the documents it targets."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.faults import stopped_at
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tripmart.llm import execution
from tripmart.llm.execution import materialize


def test_each_stage_removes_its_injected_case(spark, typical_data, documents):
    labels_df = spark.read.parquet(f"{typical_data}/labels.parquet")
    high_quality_df = documents.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars > 2000"
    )
    # Reversing high-quality texts makes them new to the corpus. The low-quality text is synthetic.
    first, second = (
        " ".join(row.text.split(" ")[::-1])
        for row in high_quality_df.orderBy("doc_id").head(2)
    )
    benchmark_text = (
        spark.read.parquet(f"{typical_data}/benchmark.parquet").first().text
    )
    low_quality_id, original_id, duplicate_id, contaminated_id = range(10_000, 10_004)
    texts = [
        (low_quality_id, first.replace(" ", "$$$ ")),
        (original_id, first),
        (original_id, first),
    ]
    texts += [
        (duplicate_id, f"{first} more"),
        (contaminated_id, f"{second} {benchmark_text}"),
        (None, second),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*texts, *EDGE_CASE_TEXTS.items())
    ]
    docs_df = documents.union(
        spark.createDataFrame(rows, documents.schema)
    ).withColumns(
        {"source": F.expr("if(doc_id % 3 = 0, 'hot', source)")}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own"))
    )

    remaining_ids = {low_quality_id, original_id, duplicate_id, contaminated_id}
    *filters, (_, mix), (_, write_shards) = corpus_pipeline.STAGES
    for (_, stage), removed_id in zip(
        filters, (low_quality_id, duplicate_id, contaminated_id), strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, typical_data))
        remaining_ids.remove(removed_id)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert {row.doc_id for row in filtered_df.collect()} & {
            low_quality_id,
            original_id,
            duplicate_id,
            contaminated_id,
        } == remaining_ids
        assert filtered_df.count() > 0.75 * docs_df.count()
        docs_df = filtered_df

    mixed_df = materialize(mix(spark, docs_df, typical_data))
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        2 * mixed_df.filter("source = 'hot'").count()
        < docs_df.filter("source = 'hot'").count()
    )
    written_ids_df = (
        write_shards(spark, mixed_df, typical_data)
        .select(F.explode("doc_ids"))
        .distinct()
    )
    assert sorted(written_ids_df.collect()) == sorted(
        mixed_df.select("doc_id").collect()
    )


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_runs_end_to_end(spark, data_root, tmp_path, rows):
    for name in ("documents", "labels", "benchmark"):
        table_df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table_df.limit(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    slots = [row.slot for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(slots) == list(range(len(slots))) and bool(slots) == bool(rows)


def test_shards_are_identical_after_worker_crashes_and_interrupted_runs(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    run_dir = tmp_path / "run"
    marker_dir = tmp_path / "deaths"
    expected = sorted(corpus_pipeline.run(spark, data_dir).drop("folder").collect())
    original_record_batch = execution._record_batch
    marker_dir.mkdir()

    def crash_once_per_stage(columns, schema):
        """Kill the first worker to produce a result in each Spark stage."""
        task = TaskContext.get()
        crash_marker = marker_dir / str(task.stageId())
        if not task.attemptNumber() and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return original_record_batch(columns, schema)

    monkeypatch.setattr(execution, "_record_batch", crash_once_per_stage)
    with stopped_at(corpus_pipeline, "drop_contaminated"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(run_dir))
    with stopped_at(corpus_pipeline, "write_table", after=True):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(run_dir))
    resumed_df = corpus_pipeline.run_with_checkpoints(spark, data_dir, str(run_dir))

    assert sorted(resumed_df.drop("folder").collect()) == expected
    assert len(list(marker_dir.iterdir())) >= 10
    attempts = [
        len(list((run_dir / name).glob("*/"))) for name, _ in corpus_pipeline.STAGES
    ]
    assert attempts == [1, 1, 2, 1, 1]
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run_with_checkpoints(spark, f"{data_root}/sf0.01", str(run_dir))
