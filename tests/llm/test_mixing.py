"""Tests for source mixing: parity with a sequential scheduler and fairness in every prefix."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tripmart.llm import mixing, queries
from tripmart.llm.mixing import (
    MAX_PERIOD,
    Mixture,
    mix_sources,
    schedule_sources,
    tempered_mixture,
)


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def earliest_deadline_first(shares, n_slots):
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            name
            for name in weights
            if math.floor(block_counts[name] / weights[name]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda s: (math.ceil((block_counts[s] + 1) / weights[s]), s or ""),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    # Sorting by deadline alone would let the dominant source run several blocks ahead.
    shares = {"heavy": 31, None: 2, "b": 3} | dict.fromkeys("cdefghij", 1)
    sizes = dict.fromkeys(shares, 400) | {"heavy": 45_000}
    rows = schedule_sources(
        make_corpus_df(spark, sizes), Mixture(shares, block_size=3)
    ).collect()
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)

    slots = sorted({(row.slot, row.source) for row in rows if row.selected})
    assert slots == list(enumerate(earliest_deadline_first(shares, len(slots))))
    block_counts = Counter()
    for slot, source in slots:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(n * (slot + 1), 44)) < 1
            for name, n in shares.items()
        )
    assert block_counts["b"] == math.ceil(400 / 3)


def test_tempering_downsamples_only_dominant_source(spark, either_join):
    docs_df = make_corpus_df(spark, {"hot": 1600, "a": 100, "b": 100, None: 1})
    mixed_rows = mix_sources(docs_df, tempered_mixture(docs_df)).collect()
    assert Counter(row.source for row in mixed_rows) == {
        "hot": 400,
        "a": 100,
        "b": 100,
        None: 1,
    }
    assert {row.source for row in mixed_rows[:32]} >= {"hot", "a", "b"}


def test_long_mixture_keeps_all_rows_of_small_sources(spark, either_join):
    small_sizes = dict.fromkeys("abcdef", 2404) | {
        "small": 483,
        "smaller": 27,
        "tiny": 9,
        None: 1,
    }
    docs_df = make_corpus_df(spark, small_sizes | {"hot": 4 * 2404})
    scheduled_rows = schedule_sources(docs_df, tempered_mixture(docs_df)).collect()
    selected_rows = [row for row in scheduled_rows if row.selected]
    assert Counter(row.source for row in selected_rows) == small_sizes | {
        "hot": 2 * 2404
    }
    assert (
        len({row.position for row in scheduled_rows})
        == len(scheduled_rows)
        == docs_df.count()
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)

    slots = sorted({(row.slot, row.source) for row in selected_rows})
    block_counts = Counter(source for _, source in slots)
    assert len(slots) > 4096
    assert slots == list(enumerate(earliest_deadline_first(block_counts, len(slots))))


@pytest.mark.parametrize("heaviest", [5, 40, 300, MAX_PERIOD])
def test_segmented_schedule_matches_sequential_schedule(spark, monkeypatch, heaviest):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 1)
    rng = random.Random(heaviest)
    shares = {f"s{n}": rng.choice([1, 1, 2, 3, 7, 19]) for n in range(25)} | {
        "heavy": heaviest
    }
    period = sum(shares.values())
    schedule_df = mixing.build_period_schedule(
        spark, Mixture(shares, blocks=period)
    ).select("offset", "source")
    assert sorted(schedule_df.collect()) == list(
        enumerate(earliest_deadline_first(shares, period))
    )


def test_thousands_of_equal_sized_sources_are_not_downsampled(spark):
    docs_df = spark.range(4200 * 12).selectExpr("id AS doc_id", "id % 4200 AS source")
    assert tempered_mixture(docs_df) == Mixture(
        {str(n): 3 for n in range(4200)}, 4, 4200 * 3
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_corpus_df(spark, {"a": 200, "b": 40})
    mixture = Mixture({"a": 1, "b": 1})
    baseline = mix_sources(docs_df, mixture).collect()
    assert mix_sources(docs_df.repartition(5), mixture).collect() == baseline
    assert mix_sources(docs_df, mixture, seed=1).collect() != baseline


def test_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "unlisted")]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string")
    docs_df = docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
    mixture = Mixture({"a": 1, "absent": 1}, block_size=1, blocks=10)

    scheduled_df = schedule_sources(docs_df, mixture).select(
        "source", "slot", "selected"
    )
    assert Counter(map(tuple, scheduled_df.collect())) == Counter(
        [("a", 0, True), ("a", 2, True), ("a", 4, True), ("unlisted", None, False)]
    )
    assert Counter(mix_sources(docs_df, mixture).collect()) == Counter(docs_df.head(3))


def test_empty_table(spark):
    docs_df = make_corpus_df(spark, {})
    assert mix_sources(docs_df, tempered_mixture(docs_df)).count() == 0


@pytest.mark.parametrize("shares", [{"a": 0}, {"a": 1.5}, {"a": MAX_PERIOD, "b": 1}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError):
        Mixture(shares)


def test_query_runs_no_python_on_the_executors(spark, typical_data, typical_texts):
    result_df = queries.source_mixture(spark, typical_data)
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(typical_texts)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))
