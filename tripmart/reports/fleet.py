"""Fleet size, measured by the number of concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.operators.star import Star

# Upper bound on spans per merge group (microseconds per minute). Used to pack level and position
# into a single integer sort key.
_MAX_SPANS = 60_000_000


def peak_concurrent_trips(star: Star) -> DataFrame:
    """Return peak trip concurrency and when it is first reached, for each day with a pickup.

    A trip is active over the half-open interval [pickup, dropoff), and duplicates count once.
    Concurrency is a running sum of +1 per pickup and -1 per dropoff. To avoid a global window over
    all events, they are aggregated by minute and then by day, so only one row per day is sorted
    globally.
    """
    trips = star.trips("pickup_datetime", "dropoff_datetime")
    events = trips.filter("pickup_datetime < dropoff_datetime").selectExpr(
        "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (begins, change)"
    )
    timestamp_totals = derive_columns(
        events.groupBy("begins").agg(
            *aliased_columns(started="count_if(change > 0)", net="sum(change)")
        ),
        peak="net",
        peak_at="begins",
        full_date="date(begins)",
        minute="hour(begins) * 60 + minute(begins)",
    )
    daily_spans = _merge_spans(
        _merge_spans(timestamp_totals, "full_date", "minute"), "full_date"
    )

    daily_spans = derive_columns(
        daily_spans,
        carried="sum(net) OVER (ORDER BY full_date) - net",
        midnight="CAST(full_date AS TIMESTAMP_NTZ)",
    )
    # Carried-over trips stay active until the day's first event, so the peak can be at midnight.
    peaks_at_midnight = "peak <= 0 AND begins > midnight"
    return daily_spans.filter("started > 0").select(
        "full_date",
        *aliased_columns(
            trips_started="started",
            peak_trips=f"carried + if({peaks_at_midnight}, 0, peak)",
            peak_at=f"if({peaks_at_midnight}, midnight, peak_at)",
        ),
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time spans into one span per ``keys`` group.

    For each span, ``begins`` is its first event time, ``net`` is its net change in concurrency,
    ``peak`` is its maximum concurrency relative to the count just before the span, and ``peak_at``
    is when that maximum is first reached.
    """
    running_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY begins ROWS UNBOUNDED PRECEDING"
    )
    agg_exprs = aliased_columns(
        begins="min(begins)",
        started="sum(started)",
        net="sum(net)",
        peak="max(level)",
        peak_at=f"max_by(peak_at, level * {_MAX_SPANS} - position)",
    )
    running_totals = derive_columns(
        spans,
        level=f"sum(net) OVER ({running_window}) - net + peak",
        position=f"count(*) OVER ({running_window})",
    )
    return running_totals.groupBy(*keys).agg(*agg_exprs)
