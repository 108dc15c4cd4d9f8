"""Incrementally scan every version of every file for credentials, deduplicating by content.

Content is addressed by its SHA-256, its *blob*. A ledger records which rule versions have been
applied to each blob, and their findings. A run scans only the pairs missing from the ledger, so a
new commit scans only its new content, and changing a rule reruns only that rule.

Uses only the DataFrame API. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.folders import Folder, unique_timestamped_name
from tripmart.llm.execution import (
    skew_safe_join,
    broadcast_if_small,
    materialize,
    write_table,
)

_FINDINGS_SCHEMA = "blob binary, rule long, start long, end long"
_SCANS_SCHEMA = "blob binary, rules array<long>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match an empty string.

    Matches are leftmost and do not overlap. The secret is capture group ``group``, which must end
    the match; secrets shorter than ``min_length`` are dropped. Texts that lack the literal
    ``hint`` are skipped without running the regex. A finding spans the secret or, with
    ``whole_match``, the full match, including any prefix such as the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        # Hash ``whole_match`` only when set, so that ledgers written without it stay valid.
        settings = astuple(self) if self.whole_match else astuple(self)[:-1]
        return int.from_bytes(hashlib.sha256(repr(settings).encode()).digest()[:8]) >> 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common credential types.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
        hint="PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"),
    Rule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=3,
        hint="://",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only log of scans and findings in ``folder``, with one immutable entry per run.

    An entry is committed by writing its marker file, so an interrupted run exposes no partial data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Folder(spark, folder)

    def entries(self) -> list[str]:
        """Return the names of the committed entries, oldest first."""
        return [
            name
            for name in (self._root / "entries").names()
            if not name.startswith(".")
        ]

    def scans(self) -> DataFrame:
        """Return ``(blob, rules)``: the rule versions that each run applied to a blob."""
        return self._read("scans", _SCANS_SCHEMA)

    def findings(self) -> DataFrame:
        """Return ``(blob, rule, start, end)`` with zero-based code point offsets, end exclusive."""
        return self._read("findings", _FINDINGS_SCHEMA)

    def record(self, scans: DataFrame, findings: DataFrame) -> None:
        """Append and commit the results of one run."""
        entry = unique_timestamped_name()
        write_table(findings, f"{self._root}/findings/{entry}")
        write_table(scans, f"{self._root}/scans/{entry}")
        (self._root / "entries").write_text(entry, "")

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = (f"{self._root}/{table}/{entry}" for entry in self.entries())
        return self._spark.read.schema(schema).parquet(*paths)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``keys``, ``blob`` and ``findings``.

    ``file_versions`` has a ``text`` column and the ``keys`` that locate it, such as a path and a
    commit. ``findings`` lists ``(kind, start, end)`` sorted by start, then by order in ``rules``;
    findings from other rule versions are excluded. Null text is treated as the empty blob. Rows
    with null keys and duplicate rows are preserved, each with its findings.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = file_versions.select(
        F.struct(*keys).alias("path"),
        F.xxhash64(*keys).alias("place"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    paths = materialize(hashed.drop("text"))
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<long>")

    pending_scans = materialize(
        _find_pending_scans(paths, ledger.scans(), rule_versions)
    )
    if not pending_scans.isEmpty():
        # Scan one location per blob to skip duplicates and avoid hot keys. Incremental runs join
        # on the few pending locations; the initial run anti-joins the few duplicates.
        join_keys = ["place", "blob"]
        if ledger.entries():
            blobs = hashed.join(broadcast_if_small(pending_scans), join_keys)
        else:
            duplicates = broadcast_if_small(
                materialize(
                    paths.select(join_keys).join(pending_scans, join_keys, "left_anti")
                )
            )
            blobs = hashed.join(duplicates, join_keys, "left_anti").withColumn(
                "rules", rule_versions
            )
        ledger.record(pending_scans.select("blob", "rules"), _apply_rules(blobs, rules))

    rule_order = F.array_position(rule_versions, F.col("rule")).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    spans_by_blob = (
        ledger.findings()
        .filter(rule_order > 0)
        .groupBy("blob")
        .agg(
            F.collect_set(F.struct("start", rule_order.alias("order"), "end")).alias(
                "spans"
            )
        )
    )
    findings = F.transform(
        F.sort_array(F.coalesce("spans", F.array())),
        lambda span: F.struct(
            kinds[span.order - 1].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return skew_safe_join(paths, materialize(spans_by_blob), "blob", "place").select(
        "path.*", F.lower(F.hex("blob")).alias("blob"), findings.alias("findings")
    )


def _find_pending_scans(
    paths: DataFrame, scans: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return ``(blob, place, rules)`` for each blob not yet scanned with all current rules."""
    blobs = paths.groupBy("blob").agg(F.min("place").alias("place"))
    applied_rules = scans.groupBy("blob").agg(
        F.flatten(F.collect_list("rules")).alias("seen")
    )
    pending_rules = F.array_except(rule_versions, F.coalesce("seen", F.array()))
    pending_scans = blobs.join(applied_rules, "blob", "left").select(
        "blob", "place", pending_rules.alias("rules")
    )
    return pending_scans.filter(F.size("rules") > 0)


def _apply_rules(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rules listed in its ``rules`` column.

    Spark has no function that returns all match offsets. The matches and the gaps between them
    cover the text exactly, so a running sum of their lengths gives each match's end offset.
    """
    text = F.col("text")

    def compute_match_lengths(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        substrings = {
            "gap": F.split(text, pattern),
            "match": F.regexp_extract_all(text, pattern, 0),
            "secret": F.regexp_extract_all(text, pattern, rule.group),
        }
        lengths = [
            F.transform(values, F.length).alias(name)
            for name, values in substrings.items()
        ]
        should_scan = F.array_contains("rules", rule.version) & text.contains(rule.hint)
        return F.struct(
            F.lit(rule.version).cast("long").alias("rule"),
            F.lit(rule.min_length).alias("min_length"),
            F.lit(rule.whole_match).alias("whole_match"),
            F.when(
                should_scan & text.rlike(rule.pattern), F.arrays_zip(*lengths)
            ).alias("pieces"),
        )

    scan_cols = ("blob", "rule", "min_length", "whole_match")
    matches = (
        blobs.select("blob", F.inline(F.array(*map(compute_match_lengths, rules))))
        .select(*scan_cols, F.posexplode("pieces").alias("number", "piece"))
        .select(*scan_cols, "number", "piece.*")
        .filter("match IS NOT NULL")
        .distinct()
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    span_length = F.when(F.col("whole_match"), F.col("match")).otherwise(
        F.col("secret")
    )
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("match")).over(running_window)
        )
        .filter("secret >= min_length")
        .select("blob", "rule", (F.col("end") - span_length).alias("start"), "end")
    )
