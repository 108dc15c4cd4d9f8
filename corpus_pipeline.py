"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset folder with the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last return rows of ``docs``
unchanged, including any extra columns. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.folders import Folder, unique_timestamped_name
from tripmart.llm.classifier import fit_classifier, keep_accepted
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.execution import write_table
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.mixing import mix_sources, tempered_mixture
from tripmart.llm.token_shards import write_training_shards
from tripmart.llm.tokenizer import Tokenizer
from tripmart.session import new_scratch_path
from tripmart.sources.dataset import Dataset

_DATASET = "dataset.txt"
_FINISHED = "finished.txt"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's labelled documents and drop the rows it rejects.

    Each row is scored on its text only. Null text is treated as an empty string.
    """
    dataset = Dataset(spark, sf_dir)
    labels = dataset.table("labels").selectExpr("doc_id", "quality AS label")
    return keep_accepted(docs, fit_classifier(dataset.table("documents"), labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, checking each row independently."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and downsample dominant ones. Null counts as its own source."""
    return mix_sources(docs, tempered_mixture(docs))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shuffled token shards; return one row per sequence with its ``folder``."""
    folder = new_scratch_path(spark, "shards")
    return write_training_shards(docs, folder, Tokenizer()).withColumn(
        "folder", F.lit(folder)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint to ``folder`` and skip stages already completed there.

    Each stage attempt writes a separate table, and a marker file then records the successful one,
    so an interruption loses only the current stage. A checkpoint folder is tied to one dataset,
    which must not change between runs.
    """
    root = Folder(spark, folder)
    if not root.has(_DATASET):
        root.write_text(_DATASET, sf_dir)
    elif (recorded_sf_dir := root.read_text(_DATASET)) != sf_dir:
        raise ValueError(f"{root} holds a run on {recorded_sf_dir}")

    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        stage_dir = root / name
        if not stage_dir.has(_FINISHED):
            attempt_id = unique_timestamped_name()
            write_table(stage(spark, docs, sf_dir), f"{stage_dir}/{attempt_id}")
            stage_dir.write_text(_FINISHED, attempt_id)
        docs = spark.read.parquet(f"{stage_dir}/{stage_dir.read_text(_FINISHED)}")
    return docs
