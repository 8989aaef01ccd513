"""Monthly volume forecasts for capacity planning.

Per-product history is too short and noisy to model directly, and renames make product series start and end
abruptly. The forecast is therefore top-down: total volume is forecast, then allocated by recent product share.

There are three candidate models for the total: a flat level, a smooth trend, and seasonal naive scaled by recent
year-over-year growth. The model is selected by backtesting on the months before the forecast origin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import combinations
from math import exp, log
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import VOLUME, total
from caseload.operators.marts import count_volume
from caseload.scratch import checkpoint
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

_MONTHS_PER_YEAR = 12

# Total volume keyed by lag, where lag 1 is the month before the origin. Months without complaints are omitted.
History = dict[int, int]


@dataclass(frozen=True)
class Forecaster:
    """Forecast models for total volume and their lookback settings."""

    # Weighted moving average coefficients for the level, most recent month first.
    level_weights: tuple[float, ...] = (0.5, 0.3, 0.2)
    trend_months: int = 18
    # Rolling-origin backtest: the number of earlier origins to evaluate, and the horizon in months.
    backtest_origins: int = 6
    backtest_horizon: int = 3

    def flat(self, history: History, step: int = 0) -> float:
        return sum(
            weight * history.get(lag, 0)
            for lag, weight in enumerate(self.level_weights, 1)
        )

    def trend(self, history: History, step: int) -> float:
        """The growth is the median over all pairs of months, so that a partial first month does not bend it."""
        months = sorted(
            (lag, volume) for lag, volume in history.items() if lag <= self.trend_months
        )
        growth = median(
            [
                log(new / old) / (lag2 - lag1)
                for (lag1, new), (lag2, old) in combinations(months, 2)
            ]
            or [0]
        )
        recent_months = [
            (lag, volume) for lag, volume in months if lag <= len(self.level_weights)
        ]
        return self.flat(
            {lag: volume * exp(growth * (lag + step)) for lag, volume in recent_months}
        )

    def seasonal(self, history: History, step: int) -> float:
        """Scale the same month of last year by year-over-year growth.

        Falls back to the flat level when there is no prior-year history.
        """
        level = self.flat(history)
        prior_level = self.flat(_as_of(history, _MONTHS_PER_YEAR))
        years, month = divmod(step, _MONTHS_PER_YEAR)
        return (
            history.get(_MONTHS_PER_YEAR - month, 0)
            * (level / prior_level) ** (years + 1)
            if prior_level
            else level
        )

    def best(self, history: History) -> Callable[[History, int], float]:
        """Return the model with the lowest absolute backtest error, preferring the simplest on ties."""
        folds = [
            (_as_of(history, origin_lag), step, history.get(origin_lag - step, 0))
            for origin_lag in range(1, self.backtest_origins + 1)
            for step in range(min(origin_lag, self.backtest_horizon))
        ]
        models = (self.flat, self.trend, self.seasonal)
        return min(
            models,
            key=lambda model: sum(
                abs(model(train, step) - actual) for train, step, actual in folds
            ),
        )


def _as_of(history: History, months_back: int) -> History:
    return {
        lag - months_back: volume
        for lag, volume in history.items()
        if lag > months_back
    }


def forecast_product_volume(
    fact: DataFrame,
    origin: date,
    horizon: int = 6,
    window: AnalysisWindow = DEFAULT_WINDOW,
    forecaster: Forecaster = Forecaster(),
) -> DataFrame:
    """Forecast product volume for ``horizon`` months starting at the month of ``origin``, using only earlier months.

    ``actual_volume`` is populated for months inside the window, and ``baseline_volume`` is the trailing
    twelve-month mean, so an origin inside the window evaluates the forecast against holdout data.
    """
    first_month = f"DATE '{origin.replace(day=1)}'"
    volumes = checkpoint(
        count_volume(fact, "product", "month_start").selectExpr(
            "product", f"int(months_between({first_month}, month_start)) AS age", VOLUME
        )
    )
    history = dict(
        volumes.filter("age > 0").groupBy("age").agg(total(VOLUME)).collect()
    )
    model = forecaster.best(history)
    total_level = forecaster.flat(history)
    factors = [
        model(history, step) / total_level if total_level else 0.0
        for step in range(horizon)
    ]

    def volume_at_lag(lag: int | str) -> str:
        return f"coalesce(try_element_at(series, {lag}), 0)"

    level = " + ".join(
        f"{weight}D * {volume_at_lag(lag)}"
        for lag, weight in enumerate(forecaster.level_weights, 1)
    )
    return (
        volumes.groupBy("product")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", VOLUME))).alias("series"),
            F.max("age").alias("oldest"),
            F.expr(
                f"sum(if(age BETWEEN 1 AND {_MONTHS_PER_YEAR}, {VOLUME}, 0)) AS baseline_total"
            ),
        )
        .filter("oldest > 0")
        .select("*", F.posexplode(F.lit(factors)).alias("ahead", "factor"))
        .selectExpr("*", f"add_months({first_month}, ahead) AS month_start")
        .selectExpr(
            "product",
            "month_start",
            f"if(month_start < DATE '{window.end}', {volume_at_lag('-ahead')}, NULL) AS actual_volume",
            f"baseline_total / {_MONTHS_PER_YEAR} AS baseline_volume",
            f"({level}) * factor AS forecast_volume",
        )
    )
