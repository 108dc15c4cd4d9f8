"""Forecast daily pickups for each zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.functions.times import parse_date_key
from tripmart.operators.star import Star
from tripmart.schemas import DIM_LOCATION

FIRST_FORECAST_DAY = date(2024, 4, 1)
RECENT_WEEKS = 4
# Half-life of the exponential decay applied to trips in the long-run zone and weekday shares.
HALF_LIFE_DAYS = 365

# Prior strength: an observed count outweighs its prior once it reaches about this many trips.
_PRIOR_TRIPS = 300


def forecast_zone_demand(
    star: Star, first_day: date = FIRST_FORECAST_DAY, days: int = 28
) -> DataFrame:
    """Forecast daily pickups for each zone in the dimension from the trips before ``first_day``.

    The forecast is a zone's recent mean for the weekday, shrunk towards a prior because most zones
    have few trips per day. The prior is the recent citywide volume, allocated by historical zone
    and weekday shares. A zone's own recent counts get more weight as they grow. ``actual_trips`` is
    the fact table's count for the day, for comparison.
    """
    last_day = first_day + timedelta(days=days - 1)
    history_df = _daily_pickups(star, date.min, first_day - timedelta(days=1))
    # Quantize weights to nonzero multiples of 1/1024 so that sums are exact in any order.
    age_days = f"datediff({literal(first_day)}, full_date)"
    decay_weight = (
        f"greatest(rint(1024 * pow(0.5, {age_days} / {HALF_LIFE_DAYS})), 1) / 1024"
    )
    is_recent = f"full_date >= {literal(first_day - timedelta(weeks=RECENT_WEEKS))}"
    weekday_counts_df = history_df.groupBy(
        "location_key", *aliased_columns(weekday="weekday(full_date)")
    ).agg(
        *aliased_columns(
            past=f"sum(trips * {decay_weight})",
            recent=f"sum(if({is_recent}, trips, 0))",
        )
    )
    zones_df = star.dimension(DIM_LOCATION)
    zone_weekdays_df = zones_df.selectExpr(
        "location_key", "explode(sequence(0, 6)) AS weekday"
    )
    rates_df = _forecast_weekday_rates(
        zone_weekdays_df.join(
            weekday_counts_df, ["location_key", "weekday"], "left"
        ).fillna(0)
    )

    horizon = f"sequence({literal(first_day)}, {literal(last_day)}, INTERVAL 1 DAY)"
    forecasts_df = rates_df.selectExpr(
        "location_key",
        f"explode(filter({horizon}, day -> weekday(day) = weekday)) AS full_date",
        "forecast_trips",
    )
    actuals_df = _daily_pickups(star, first_day, last_day)
    return forecasts_df.join(
        actuals_df, ["location_key", "full_date"], "left"
    ).selectExpr(
        "location_key",
        "full_date",
        "coalesce(trips, 0) AS actual_trips",
        "forecast_trips",
    )


def _daily_pickups(star: Star, first: date, last: date) -> DataFrame:
    pruned_star = star.during(int(f"{first:%Y%m}"), int(f"{last:%Y%m}"))
    trips = pruned_star.trips("pickup_location_key AS location_key", "pickup_date_key")
    in_range_df = trips.filter(
        f"pickup_date_key BETWEEN {first:%Y%m%d} AND {last:%Y%m%d}"
    )
    counts_df = in_range_df.groupBy("location_key", "pickup_date_key").agg(
        *aliased_columns(trips="count(*)")
    )
    return derive_columns(counts_df, full_date=parse_date_key("pickup_date_key"))


def _forecast_weekday_rates(counts: DataFrame) -> DataFrame:
    """Add ``forecast_trips`` from ``past`` and ``recent`` counts, one row per zone and weekday."""
    marginals_df = derive_columns(
        counts,
        city_past="sum(past) OVER ()",
        city_recent="sum(recent) OVER ()",
        weekday_past="sum(past) OVER (PARTITION BY weekday)",
        zone_past="sum(past) OVER (PARTITION BY location_key)",
        zone_recent="sum(recent) OVER (PARTITION BY location_key)",
    )
    smoothed_df = derive_columns(
        marginals_df,
        volume=_posterior_mean(
            "zone_recent", "try_divide(zone_past, city_past) * city_recent"
        ),
        on_weekday=_posterior_mean(
            "past", "try_divide(weekday_past, city_past) * zone_past"
        ),
    )
    expected_df = derive_columns(
        smoothed_df, expected="coalesce(volume * try_divide(on_weekday, zone_past), 0)"
    )

    # Under Poisson noise, a count's variance equals its mean. Larger squared errors mean history
    # is a poor predictor (e.g. after a one-off event), so it gets less weight (James-Stein).
    sum_squared_errors = "sum(pow(recent - expected, 2)) OVER ()"
    shrinkage = f"least(1, try_divide(city_recent, {sum_squared_errors}))"
    blended = f"(1 - {shrinkage}) * recent + {shrinkage} * expected"
    return derive_columns(expected_df, forecast_trips=f"({blended}) / {RECENT_WEEKS}")


def _posterior_mean(observed: str, expected: str) -> str:
    """Return SQL for a Poisson rate's posterior mean under a gamma prior with mean ``expected``."""
    return f"(({expected}) * ({observed} + {_PRIOR_TRIPS}) / ({expected} + {_PRIOR_TRIPS}))"
