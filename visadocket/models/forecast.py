"""Forecast each state's monthly filings a year ahead.

The forecast is top-down: the national annual total times the month's seasonal share times the
state's share. Most states have too few filings to estimate their own seasonality or trend reliably.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import all_not_null
from visadocket.models.evaluation import Backtest
from visadocket.operators.ranking import count_filings
from visadocket.workspace import materialize, materialize_with_metrics

# Exponential decay factor applied to a filing's weight per year of age.
_YEARLY_DECAY = 0.8
DAMPING = 0.9


def forecast_filings(
    filings: DataFrame, start: date, damping: float = DAMPING
) -> Backtest:
    """Forecast twelve months beginning with the month of ``start``, using only earlier filings.

    The metrics are the total absolute error of the forecast and of a baseline that predicts each
    state's trailing twelve-month mean. For ``damping``, see :func:`national_forecast`.
    """
    origin = start.year * 12 + start.month - 1
    with_offsets = filings.withColumn(
        "ahead", periods.month_index("primary_date") - origin
    )
    counts = materialize(
        count_filings(with_offsets, "worksite_state", "ahead"), "state-months"
    )
    # Collects only one row per calendar month.
    history = dict(
        counts.filter(F.col("ahead") < 0).groupBy("ahead").sum("filings").collect()
    )
    total_weight = sum(
        _recency_weight(month) * count for month, count in history.items()
    )

    national_totals = national_forecast(history, damping)
    exploded_totals = F.posexplode(F.lit(national_totals)).alias("ahead", "national")
    month = periods.month_label(periods.month_start_from_index(F.col("ahead") + origin))
    state_forecasts = (
        _compute_state_stats(counts, total_weight)
        .select("*", exploded_totals)
        .select(
            "worksite_state",
            month.alias("received_month"),
            F.zeroifnull(F.try_element_at("actual", "ahead")).alias("filings"),
            (F.col("share") * F.col("national")).alias("forecast"),
            "baseline",
        )
    )
    predictions, metrics = materialize_with_metrics(
        state_forecasts,
        "forecast",
        error=F.sum(F.abs(F.col("forecast") - F.col("filings"))),
        baseline_error=F.sum(F.abs(F.col("baseline") - F.col("filings"))),
    )
    return Backtest("forecast", predictions.drop("baseline"), metrics)


def national_forecast(
    history: Mapping[int, int], damping: float = DAMPING
) -> list[float]:
    """Forecast twelve monthly totals from ``history``, keyed by month offset (-1 is the latest).

    The last year's total is scaled by yearly growth to the power of ``damping``: 1 continues the
    trend and 0 ignores it. Trend and seasonality are fitted on all months, weighted by recency.
    """
    growth = _yearly_growth(history)
    last_year = dict.fromkeys(range(-12, 0), 0)
    level = sum(history.get(month, 0) for month in last_year) * growth**damping
    # Add-one smoothing avoids a zero forecast for months with no past filings.
    weighted_counts, exposure = [1.0] * 12, [0.0] * 12
    for month, count in {**last_year, **history}.items():
        # Adjust for each year's trend level so that a partial year does not bias monthly shares.
        age = (-month - 1) // 12
        weight = (_YEARLY_DECAY * min(growth, 1)) ** age
        weighted_counts[month % 12] += weight * count
        exposure[month % 12] += (_YEARLY_DECAY / max(growth, 1)) ** age
    seasonal_factors = [
        count / years for count, years in zip(weighted_counts, exposure)
    ]
    return [level * factor / sum(seasonal_factors) for factor in seasonal_factors]


def _yearly_growth(history: Mapping[int, int]) -> float:
    """Return the precision-weighted geometric mean of the monthly year-over-year ratios."""
    log_sum = weight_sum = 0.0
    for month, count in history.items():
        if count and (previous := history.get(month - 12)):
            weight = _recency_weight(month) * count * previous / (count + previous)
            log_sum = log_sum + weight * math.log(count / previous)
            weight_sum = weight_sum + weight
    return math.exp(log_sum / weight_sum) if weight_sum else 1.0


def _compute_state_stats(counts: DataFrame, total_weight: float) -> DataFrame:
    """Compute the national ``share``, ``baseline`` and ``actual`` counts of states with history."""
    month_offset = F.col("ahead")
    count = F.col("filings")
    weighted_count = count * F.pow(_YEARLY_DECAY, F.floor((-month_offset - 1) / 12))
    return (
        counts.groupBy("worksite_state")
        .agg(
            (F.sum(F.when(month_offset < 0, weighted_count)) / total_weight).alias(
                "share"
            ),
            (
                F.sum(F.when(month_offset.between(-12, -1), count).otherwise(0)) / 12
            ).alias("baseline"),
            F.map_from_entries(F.collect_list(F.struct(month_offset, count))).alias(
                "actual"
            ),
        )
        .filter(all_not_null("share"))
    )


def _recency_weight(month: int) -> float:
    return _YEARLY_DECAY ** ((-month - 1) // 12)
