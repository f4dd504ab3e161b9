"""Return and risk metrics, expressed as aggregates over a column of periodic returns.

Null returns are ignored; fill them with 0 first to count them as flat days. Every aggregate
returns 0 on empty input.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    lit,
    product,
    stddev_samp,
    when,
)

from tickloom.functions.numeric import ratio_or_zero, relative_change


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date.

    With one row per date, partition size is bounded by the number of dates.
    """
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_dates_window(keys: Sequence[str]) -> WindowSpec:
    return date_ordered_window(keys).rowsBetween(Window.unboundedPreceding, -1)


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def equity(returns: Column, keys: Sequence[str]) -> Column:
    """Compute the equity curve as the cumulative product of ``1 + return``.

    Uses a direct product rather than a sum of logs because factors may be zero or negative.
    """
    return product(1 + returns).over(cumulative_window(keys))


def drawdown(current_equity: Column, peak: Column) -> Column:
    """Return the relative decline from the peak, or 0 if the peak is zero."""
    return coalesce(relative_change(current_equity, peak), lit(0.0))


def compound_growth(returns: Column) -> Column:
    """Return the compound growth factor: the final equity for an initial capital of 1."""
    return coalesce(product(1 + returns), lit(1.0))


def cumulative_return(returns: Column) -> Column:
    return compound_growth(returns) - 1


def annualized_return(returns: Column, periods_per_year: int) -> Column:
    """Compute the annualized compound return, counting null returns as periods.

    The result is null if final equity is negative, as it has no real root.
    """
    exponent = ratio_or_zero(lit(periods_per_year), count("*"))
    return when(
        compound_growth(returns) >= 0, F.pow(compound_growth(returns), exponent) - 1
    )


def mean_return(returns: Column) -> Column:
    return coalesce(avg(returns), lit(0.0))


def volatility(returns: Column) -> Column:
    """Return the sample standard deviation; exactly 0 for constant input under any partitioning."""
    return when(F.max(returns) > F.min(returns), stddev_samp(returns)).otherwise(0.0)


def sharpe_ratio(
    returns: Column, periods_per_year: int, risk_free_rate: float = 0.0
) -> Column:
    """Return the annualized ratio of mean excess return to volatility; 0 if volatility is zero."""
    excess_return = avg(returns) - risk_free_rate / periods_per_year
    return math.sqrt(periods_per_year) * ratio_or_zero(
        excess_return, volatility(returns)
    )


def max_drawdown(drawdowns: Column) -> Column:
    return coalesce(F.min(drawdowns), lit(0.0))


def win_rate(returns: Column) -> Column:
    """Return the fraction of non-null returns that are strictly positive."""
    return ratio_or_zero(count_if(returns > 0), count(returns))
