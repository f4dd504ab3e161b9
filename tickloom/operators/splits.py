"""Chronological train/test splits of the feature table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    size,
    sort_array,
    when,
)

from tickloom.settings import SplitSettings

log = logging.getLogger(__name__)


def assign_split(cutoff: date) -> Column:
    """Return ``train`` for dates up to and including the cutoff, otherwise ``test``."""
    return when(col("date") <= cutoff, "train").otherwise("test")


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split of ``rows`` by date, where ``cut`` is the last training date."""

    rows: DataFrame
    cut: date

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("date") <= self.cut)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("date") > self.cut)

    def with_sides(self) -> DataFrame:
        """Return all rows with ``side`` (train or test) and ``split_date`` columns added."""
        return self.rows.withColumns(
            {"side": assign_split(self.cut), "split_date": lit(self.cut)}
        )

    def with_purged_sides(self) -> DataFrame:
        """Like ``with_sides``, but purge training rows whose ``label_date`` is after the cutoff."""
        side = (
            when(isnull("future_return"), "unlabelled")
            .when(col("date") > self.cut, "test")
            .when(col("label_date") > self.cut, "purged")
            .otherwise("train")
        )
        return self.with_sides().withColumn("side", side)

    def describe(self) -> DataFrame:
        """Summarize each split's date range, date/ticker/row counts and positive label rate."""
        return (
            self.with_sides()
            .groupBy("side", "split_date")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count_distinct("date").alias("dates"),
                count_distinct("ticker").alias("tickers"),
                F.count("*").alias("row_count"),
                avg("label").alias("up_share"),
            )
        )


def split_by_fraction(df: DataFrame, fraction: float) -> TimeSplit:
    """Split at ``fraction`` of the distinct dates, keeping at least two train and one test date."""
    dates = sort_array(collect_set("date"))
    count = size(dates)
    index = greatest(lit(1), least(count - 2, floor(count * fraction).cast("int")))
    num_dates, cutoff = df.agg(count, get(dates, index)).first()
    if num_dates < 3:
        raise ValueError(
            f"A time split needs at least three distinct dates, found {num_dates}"
        )
    return TimeSplit(df, cutoff)


def split_by_time(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> TimeSplit:
    """Split at the configured date, or by fraction if it is unset or leaves either set empty."""
    if settings.train_end is None:
        return split_by_fraction(df, settings.train_fraction)
    split = TimeSplit(df, settings.train_end)
    if not split.train.isEmpty() and not split.test.isEmpty():
        return split
    split = split_by_fraction(df, settings.train_fraction)
    log.warning(
        "Cut %s leaves a side empty; falling back to %s", settings.train_end, split.cut
    )
    return split
