"""Risk and performance queries on daily portfolio returns."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bootstrap, risk
from tickloom.queries.inputs import table


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk metrics for each series, treating missing returns as zero."""
    return risk.summarize_returns(table(spark, data_dir, "portfolio_returns"))


def observed_return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and Sharpe ratio (0% and 4% risk-free rates), ignoring missing returns."""
    return risk.compute_observed_ratios(table(spark, data_dir, "portfolio_returns"))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date returns for each series."""
    return risk.monthly_returns(table(spark, data_dir, "portfolio_returns"))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' return, volatility and Sharpe ratio over a rolling 20-period window."""
    return risk.rolling_risk(table(spark, data_dir, "portfolio_returns"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its depth, duration and recovery date."""
    return risk.drawdown_episodes(table(spark, data_dir, "portfolio_returns"))


def bootstrap_sharpe_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each series' Sharpe ratio to assess significance."""
    return bootstrap.bootstrap_sharpe(table(spark, data_dir, "portfolio_returns"))
