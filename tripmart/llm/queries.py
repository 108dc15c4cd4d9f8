"""Queries that run the text operators on a dataset's tables with production parameters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    classifier,
    decontamination,
    jaccard,
    language_model,
    licenses,
    mixing,
    quality_rules,
    secrets,
    substrings,
    token_shards,
)
from tripmart.llm.tokenizer import Tokenizer
from tripmart.session import new_scratch_path
from tripmart.sources.dataset import Dataset


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a block and slot in a mixture that downweights dominant sources."""
    documents = _read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.schedule_sources(documents, mixing.tempered_mixture(documents))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.JaccardJoin(_read_documents(spark, data_dir)).components()


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards in scratch space, and list every sequence."""
    output_dir = new_scratch_path(spark, "shards")
    return token_shards.write_training_shards(
        _read_documents(spark, data_dir), output_dir, Tokenizer()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a classifier trained with a third of the labels held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = classifier.fit_classifier(
        documents, _labels(spark, data_dir).filter(~held_out)
    )
    scored = classifier.classify(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions and those whose text it contains."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mentioned = F.col("mentions.label")
    contained = F.filter("blocks", lambda block: block.best).label
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(mentioned).alias("base_labels"),
        format_labels(F.concat(mentioned, contained)).alias("labels"),
        F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the matching items."""
    benchmark_items = Dataset(spark, data_dir).table("benchmark")
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark_items
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents using a class-based language model fit with a seventh of them held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = language_model.fit_class_model(documents.filter(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and hash the remainder."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forests."""
    scored = quality_rules.apply_quality_rules(
        _read_documents(spark, data_dir), _labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    anomaly_cols = (f"{group}_anomaly" for group in quality_rules.STATISTIC_GROUPS)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", *anomaly_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of generic ones.

    A generic finding spans its whole match, so an assignment starts at the variable name.
    """
    ledger = secrets.BlobLedger(spark, new_scratch_path(spark, "ledger"))
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in generic_kinds)
        for rule in secrets.DEFAULT_RULES
    ]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return secrets.scan_secrets(
        _read_documents(spark, data_dir), ledger, rules=rules
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("labels")
        .selectExpr("doc_id", "quality AS label")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by a deterministic hash of ``doc_id``; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
