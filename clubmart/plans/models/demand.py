"""Forecast each item's unit sales for the coming weeks.

An item's share of all sales is exponentially smoothed over all past periods and applied to the
latest period's total. The decay factor is selected by backtesting on the most recent periods.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    map_from_entries,
    struct,
)

from clubmart.functions.amounts import or_zero
from clubmart.functions.times import seconds_between, utc
from clubmart.plans.sales.items import with_purchase_columns
from clubmart.scratch import scratch_table

PERIOD = timedelta(days=28)
BACKTEST_PERIODS = 3

# Candidate decay factors: the weight of a period relative to the one after it.
DECAYS = (0.85, 0.7, 0.5, 0.25, 1.0)


class ForecastError(NamedTuple):
    """Total absolute error over all items, for the model and a naive previous-period baseline."""

    model: float
    baseline: int


def forecast_item_demand(
    catalog: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    start: datetime | str,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Return each item's forecast, actual and previous units for the period from ``start``."""
    period_sales = scratch_table(
        _aggregate_units_per_period(catalog, purchases, lines, utc(start), period)
    )
    # Safe to collect to the driver: there is only one row per period.
    period_totals = dict(period_sales.groupBy("periods_ago").sum("units").collect())

    def compute_backtest_error(decay: float) -> Column:
        lags = range(1, BACKTEST_PERIODS + 1)
        return reduce(
            add,
            (
                F.abs(_get_lagged_units(lag) - _forecast(lag, decay, period_totals))
                for lag in lags
            ),
        )

    series = period_sales.groupBy("item_id").agg(
        array_sort(collect_list(struct("periods_ago", "units"))).alias("sales")
    )
    errors = series.agg(
        *(or_zero(F.sum(compute_backtest_error(decay))) for decay in DECAYS)
    ).first()
    best_decay = DECAYS[errors.index(min(errors))]
    return catalog.join(series, "item_id", "left").select(
        "item_id",
        _get_lagged_units(1).alias("previous_units"),
        _get_lagged_units(0).alias("actual_units"),
        _forecast(0, best_decay, period_totals).alias("forecast_units"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastError:
    """Compute the total absolute error of the forecasts and the baseline against actual sales."""
    actual = col("actual_units")
    abs_errors = (
        F.abs(col(name) - actual) for name in ("forecast_units", "previous_units")
    )
    return ForecastError(
        *forecasts.agg(*(or_zero(F.sum(error)) for error in abs_errors)).first()
    )


def _get_lagged_units(periods_ago: int) -> Column:
    return or_zero(map_from_entries("sales")[periods_ago])


def _aggregate_units_per_period(
    catalog: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    start: datetime,
    period: timedelta,
) -> DataFrame:
    """Sum each item's ``units`` in the period from ``start`` and in every period before it."""
    sold_at = col("transaction_ts")
    periods_ago = -floor(seconds_between(lit(start), sold_at) / period.total_seconds())
    purchases_in_range = purchases.filter(sold_at < start + period)
    period_sales = (
        with_purchase_columns(
            lines, purchases_in_range, periods_ago.alias("periods_ago")
        )
        .groupBy("item_id", "periods_ago")
        .agg(F.sum("quantity").alias("units"))
    )
    return period_sales.join(catalog, "item_id", "left_semi")


def _forecast(
    periods_ago: int, decay: float, period_totals: Mapping[int, int]
) -> Column:
    """Forecast one period from all the periods before it."""
    min_lag = periods_ago + 1
    smoothed_total = sum(
        period_totals[lag] * decay ** (lag - min_lag)
        for lag in sorted(period_totals)
        if lag >= min_lag
    )
    scale = (
        period_totals.get(min_lag, 0) / smoothed_total if smoothed_total > 0 else 0.0
    )
    weighted_units = f"sale.units * pow({decay!r}D, sale.periods_ago - {min_lag})"
    merge_expr = f"(level, sale) -> level + if(sale.periods_ago >= {min_lag}, {weighted_units}, 0)"
    return greatest(expr(f"aggregate(sales, 0D, {merge_expr})") * scale, lit(0.0))
