"""A multiplicative model for positive targets such as fares and durations.

A prediction is a base value times one learned factor per feature group, for example one for the
route and one for the hour. The model is fitted using only aggregations, handles high-cardinality
features, and its factors are directly interpretable as multipliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.operators.combining import materialize_lookup
from tripmart.session import checkpoint

# A log residual of this size keeps about a third of its weight; one twice as large keeps 2%.
_OUTLIER_SCALE = 1.5
_REFITS = 2
_NO_TREND = "0D"


@dataclass(frozen=True)
class Factor:
    """A multiplier learned for each combination of ``features`` values.

    It is shrunk towards 1 by ``prior_trips`` pseudo-observations with zero residual, and defaults
    to 1 for unseen combinations.
    """

    features: tuple[str, ...]
    prior_trips: float


@dataclass(frozen=True)
class FactorModel:
    """A fitted model: a SQL expression for the log base value and a log-effect table per factor."""

    base: str
    tables: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        target: str,
        factors: Sequence[Factor],
        trend: str = _NO_TREND,
    ) -> FactorModel:
        """Fit on trips with a positive ``target``, in log space to limit the effect of outliers.

        The log base value is linear in the optional numeric feature ``trend``. Groups with large
        residuals are downweighted throughout, so outliers distort neither the trend nor the
        factors. Factors are then fitted sequentially on the residuals. Trips are scanned once and
        aggregated to one row per feature combination, and all fitting uses those aggregates.
        """
        features = list(
            dict.fromkeys(name for factor in factors for name in factor.features)
        )
        agg_exprs = aliased_columns(
            weight="count(*)", observed=f"avg(ln({target}))", position=f"avg({trend})"
        )
        group_stats = checkpoint(
            trips.filter(f"{target} > 0").groupBy(features).agg(*agg_exprs)
        )

        intercept, slope = map(literal, _fit_weighted_line(group_stats))
        initial_stats = group_stats
        for _ in range(_REFITS if trend != _NO_TREND else 0):
            scaled_residual = (
                f"(observed - {intercept} - {slope} * position) / {_OUTLIER_SCALE}"
            )
            group_stats = derive_columns(
                initial_stats, weight=f"weight * exp(-pow({scaled_residual}, 2))"
            )
            intercept, slope = map(literal, _fit_weighted_line(group_stats))
        model = cls(f"{intercept} + {slope} * position")
        for factor in factors:
            effect = f"sum(weight * (observed - _log)) / (sum(weight) + {factor.prior_trips})"
            table = (
                model._with_log(group_stats)
                .groupBy(*factor.features)
                .agg(*aliased_columns(_effect=effect))
            )
            model = replace(
                model, tables=(*model.tables, (factor, materialize_lookup(table)))
            )
        return replace(model, base=f"{intercept} + {slope} * {trend}")

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Predictions are always finite and positive."""
        prediction_expr = "exp(greatest(-50, least(_log, 50)))"
        return derive_columns(
            self._with_log(trips), **{output_col: prediction_expr}
        ).drop("_log")

    def _with_log(self, df: DataFrame) -> DataFrame:
        df = derive_columns(df, _log=self.base)
        for factor, table in self.tables:
            joined = df.join(table, list(factor.features), "left")
            df = derive_columns(joined, _log="_log + coalesce(_effect, 0)").drop(
                "_effect"
            )
        return df


def _fit_weighted_line(group_stats: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope of a weighted least-squares fit to the group aggregates."""
    terms = ("position", "observed", "position * position", "position * observed")
    means = (f"coalesce(sum(weight * {term}) / sum(weight), 0)" for term in terms)
    x, y, xx, xy = group_stats.selectExpr(*means).first()
    variance = xx - x * x
    slope = (xy - x * y) / variance if variance > 1e-6 else 0.0
    return y - slope * x, slope
