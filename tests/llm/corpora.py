"""Small synthetic corpora and a reference implementation of word tokenization."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Edge cases that every operator must handle, keyed by ids that no other test corpus uses.
EDGE_CASE_TEXTS = {
    -(2**63): "smallest id",
    -7: None,
    -6: "",
    -5: " \t\r\n\x0b\x0c",
    -4: "one",
    -3: "ÉCOLE École école\u00a0x \U0001f600 \x00 \x1c\x85 İ",
    -2: "echo " * 30_000,
    -1: "x" * 200_000,
    2**63 - 1: "smallest ID",
}
# Names that collide with the columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "rank count score bucket block slot blob label spans row part rules".split()
)


def make_documents_df(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame plus columns with conflicting names."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    base_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return base_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return edited


def with_shuffled_ids(rng: random.Random, texts: list[list[str]]) -> dict[int, str]:
    return dict(
        zip(rng.sample(range(10 * len(texts)), len(texts)), map(" ".join, texts))
    )
