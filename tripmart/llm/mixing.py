"""Interleave sources according to target weights with proportionate-fair (Pfair) scheduling.

The ``k``-th block of a source with weight ``w`` is released at slot ``floor((k - 1) / w)`` and must
be scheduled before slot ``ceil(k / w)``. Scheduling released blocks earliest-deadline-first meets
all deadlines (Baruah et al., 1996), so in every prefix of the mixture each source is less than one
block from its target share. With integer shares the schedule is periodic: one period is computed,
and every block's slot is derived from it arithmetically. A period of any length is split into
intervals that are scheduled in parallel, with the same result as sequential scheduling.

This module uses only the DataFrame API.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.execution import broadcast_if_small, hash_bucket, materialize

# Maximum slots in a repeating period. Every repetition joins to it, so it must be broadcast.
MAX_PERIOD = 8192
# Slots per scheduling interval. The square root of the period is used if it is larger.
STRETCH_SLOTS = 1024
# Sources are ranked in parallel hash buckets: minimum bucket count, approximate maximum rows each.
LEAST_PARTS, PART_DOCUMENTS = 256, 100_000
SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot", "position", "selected")


@dataclass(frozen=True)
class Mixture:
    """Integer ``shares`` per source (None is the null source) and a total length in blocks.

    If ``blocks`` is None, the mixture ends as soon as any source cannot fill its slot.
    """

    shares: Mapping[str | None, int]
    block_size: int = 4
    blocks: int | None = None

    def __post_init__(self):
        if self.block_size < 1 or any(
            n < 1 or n != int(n) for n in self.shares.values()
        ):
            raise ValueError("shares and block_size must be positive whole numbers")
        if self.period > MAX_PERIOD and (
            self.blocks is None or self.blocks > self.period
        ):
            raise ValueError(f"shares that repeat may add up to at most {MAX_PERIOD}")

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.shares.values())


def tempered_mixture(
    documents: DataFrame, exponent: float = 0.5, block_size: int = 4
) -> Mixture:
    """Build a mixture that downsamples large sources without repeating any document.

    Sources up to the median size are used in full. Larger ones contribute in proportion to their
    size raised to ``exponent``: 1 keeps the original proportions and 0 caps them at the median.
    A source's share is the number of blocks it contributes, and the mixture is one period long.
    """
    counts = documents.groupBy(F.col("source").cast("string")).count().collect()
    if not counts:
        return Mixture({}, block_size, 0)
    sizes = {source: math.ceil(count / block_size) for source, count in counts}
    median = sorted(sizes.values())[(len(sizes) - 1) // 2]
    # Round before truncating so that floating-point error does not drop a block.
    tempered = {
        name: round(median * (n / median) ** exponent, 4) for name, n in sizes.items()
    }
    shares = {name: min(n, max(int(tempered[name]), 1)) for name, n in sizes.items()}
    return Mixture(shares, block_size, sum(shares.values()))


def schedule_sources(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add the :data:`SCHEDULE_COLUMNS`, which give each row's position in the mixture.

    Each ``source`` is shuffled using ``seed`` and split into blocks of ``block_size`` rows; the
    last may be partial. A block's ``slot`` lies in ``[release, deadline)``, ``position`` orders the
    rows, and ``selected`` marks rows within the mixture's length. A source exhausted before an
    explicit length leaves its slots empty. Rows of a source without a share have no slot and are
    not selected. Null ids and duplicate rows get no special handling, and the text is ignored.
    Input columns named like a schedule column are overwritten.
    """
    input_rows = documents.drop(*SCHEDULE_COLUMNS)
    return _build_schedule(input_rows, mixture, seed).select("row.*", *SCHEDULE_COLUMNS)


def mix_sources(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources`, unchanged and in mixture order."""
    selected = _build_schedule(documents, mixture, seed).filter("selected")
    return selected.orderBy("position").select("row.*")


def build_period_schedule(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return the schedule for one period as ``(source, share, turn, offset)``.

    ``offset`` is the slot of the source's block number ``turn``. Deadline ties are broken by
    ascending source name.
    """
    names = sorted(mixture.shares, key=lambda name: (name is not None, name))
    sources = F.lit(names).cast("array<string>")
    shares = F.lit([int(mixture.shares[name]) for name in names]).cast("array<bigint>")
    period = mixture.period
    interval_length = max(STRETCH_SLOTS, math.isqrt(period))
    n_partitions = spark.sparkContext.defaultParallelism
    start = F.col("start")
    end = F.least(F.col("start") + interval_length, F.lit(period))

    released_counts = F.transform(
        shares, lambda share: _div(start * share + period - 1, period)
    )
    no_backlog_counts = _schedule_interval(
        released_counts, start, end, shares, period
    ).sent
    intervals = spark.range(0, period, interval_length, n_partitions).toDF("start")
    intervals = intervals.select(
        "start", end.alias("end"), no_backlog_counts.alias("alone")
    )
    start_states = _interval_start_counts(intervals, shares, period).repartition(
        n_partitions
    )

    block_order = _schedule_interval(F.col("sent"), start, end, shares, period).order
    assignments = start_states.select(
        "start", F.posexplode(block_order).alias("place", "winner")
    )
    return assignments.select(
        sources[F.col("winner.source")].alias("source"),
        shares[F.col("winner.source")].alias("share"),
        "winner.turn",
        (start + F.col("place")).alias("offset"),
    )


def _schedule_interval(
    start_counts: Column, start: Column, end: Column, shares: Column, period: int
) -> Column:
    """Schedule slots ``[start, end)``, given each source's count of already scheduled blocks.

    Returns a struct of the block ``order`` and the per-source counts at the end (``sent``).
    """

    def schedule_slot(state: Column, slot: Column) -> Column:
        def get_priority(count: Column, source: Column) -> Column:
            release, deadline = _release_and_deadline(count, shares[source], period)
            return F.when(
                release <= slot, F.struct(deadline.alias("due"), source.alias("source"))
            )

        def update_state(next_source: Column) -> Column:
            counts = F.transform(
                state.sent, lambda n, i: n + next_source.eqNullSafe(i).cast("long")
            )
            block = F.struct(
                next_source.alias("source"), state.sent[next_source].alias("turn")
            )
            block_order = F.concat(state.order, F.array(block))
            return F.struct(counts.alias("sent"), block_order.alias("order"))

        return _bind_once(
            F.array_min(F.transform(state.sent, get_priority)).source, update_state
        )

    state_schema = (
        "struct<sent: array<bigint>, order: array<struct<source: int, turn: bigint>>>"
    )
    return F.aggregate(
        F.sequence(start, end - 1),
        F.struct(start_counts, F.array()).cast(state_schema),
        schedule_slot,
    )


def _interval_start_counts(
    intervals: DataFrame, shares: Column, period: int
) -> DataFrame:
    """Return ``(start, sent)``: the per-source count of blocks scheduled before each interval.

    ``alone`` holds the per-source counts at an interval's ``end``, assuming no backlog at its
    ``start``. A backlogged block can take any slot, so when there are more blocks than slots, the
    excess blocks with the latest deadlines carry over to the next interval.
    """

    def append_next_state(states: Column, interval: Column) -> Column:
        start_counts = F.element_at(states, -1).sent

        def get_last_priority(n: Column, source: Column) -> Column:
            deadline = F.when(
                n > start_counts[source],
                _release_and_deadline(n - 1, shares[source], period)[1],
            ).otherwise(0)
            return F.struct(deadline.alias("due"), source.alias("source"))

        def defer_blocks_after(cutoff: Column) -> Column:
            return F.transform(
                interval.alone,
                lambda n, source: n
                - (get_last_priority(n, source) > cutoff).cast("long"),
            )

        excess = F.aggregate(
            interval.alone, -interval.end, lambda acc, n: acc + n
        ).cast("int")
        cutoff = F.sort_array(
            F.transform(interval.alone, get_last_priority), asc=False
        )[excess]
        next_state = F.struct(
            interval.end.alias("start"),
            _bind_once(cutoff, defer_blocks_after).alias("sent"),
        )
        return F.concat(states, F.array(next_state))

    initial_states = F.array(
        F.struct(F.lit(0), F.array_repeat(F.lit(0), F.size(shares)))
    )
    initial_states = initial_states.cast(
        "array<struct<start: bigint, sent: array<bigint>>>"
    )
    sorted_intervals = F.sort_array(
        F.collect_list(F.struct("start", "end", "alone"))
    ).alias("stretches")
    start_states = intervals.agg(sorted_intervals).select(
        F.inline(F.aggregate("stretches", initial_states, append_next_state))
    )
    return start_states.filter(F.col("start") < period)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` via a one-element array, so ``value`` is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _release_and_deadline(
    block: Column, share: Column, period: int
) -> tuple[Column, Column]:
    """Return the release time and deadline for a source's zero-based block index."""
    return _div(block * period, share), _div((block + 1) * period + share - 1, share)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _build_schedule(documents: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    n_buckets = max(math.ceil(documents.count() / PART_DOCUMENTS), LEAST_PARTS)
    # Wrap the source in a struct to get a null-safe join key.
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col("source").cast("string").alias("source")).alias("stream"),
        hash_bucket(n_buckets, F.lit(seed), "doc_id").alias("part"),
    )
    source_window = Window.partitionBy("stream").orderBy("part")
    bucket_sizes = rows.groupBy("stream", "part").count()
    bucket_sizes = materialize(
        bucket_sizes.withColumn(
            "before", F.sum("count").over(source_window) - F.col("count")
        )
    )

    bucket_window = Window.partitionBy("stream", "part").orderBy(
        F.xxhash64("row.doc_id", F.lit(seed)), "row.doc_id"
    )
    ranked = (
        rows.withColumn("within", F.row_number().over(bucket_window) - 1)
        .join(broadcast_if_small(bucket_sizes), ["stream", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .withColumn("block", _div(F.col("rank"), mixture.block_size))
    )

    period_schedule = materialize(
        build_period_schedule(documents.sparkSession, mixture).select(
            F.struct("source").alias("stream"), "share", "turn", "offset"
        )
    )
    shares = period_schedule.filter("turn = 0").select("stream", "share")
    offsets = broadcast_if_small(period_schedule.drop("share"))
    block, share = F.col("block"), F.col("share")
    slot = _div(block, share) * mixture.period + F.col("offset")

    def with_offsets(blocks: DataFrame) -> DataFrame:
        # Blocks without a share fall back to their block index to avoid skew on a null join key.
        index_in_period = F.coalesce(block % share, block)
        return blocks.withColumn("turn", index_in_period).join(
            offsets, ["stream", "turn"], "left"
        )

    n_slots = mixture.blocks
    if n_slots is None:
        first_missing_block = F.ceil(F.sum("count") / mixture.block_size).alias("block")
        source_ends = shares.join(
            bucket_sizes.groupBy("stream").agg(first_missing_block), "stream", "left"
        )
        n_slots = (
            with_offsets(source_ends.fillna({"block": 0})).agg(F.min(slot)).first()[0]
            or 0
        )

    release, deadline = _release_and_deadline(block, share, mixture.period)
    return with_offsets(ranked.join(F.broadcast(shares), "stream", "left")).withColumns(
        {
            "release": release,
            "deadline": deadline,
            "slot": slot,
            "position": slot * mixture.block_size + F.col("rank") % mixture.block_size,
            "selected": F.coalesce(slot < n_slots, F.lit(False)),
        }
    )
