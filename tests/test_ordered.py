"""Check that order-dependent results match with and without range-partitioning groups into slices."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.support import INF, assert_same_rows, make_dataframe
from tickloom.operators.ordered import OrderedGroups, exact_medians

SCHEMA = "key string, value double, id int"


@pytest.fixture
def rows() -> list[tuple]:
    """Return skewed rows: about half share one hot key, and many have tied values."""
    rng = random.Random(5)
    keys = rng.choices(["hot", "hot", "hot", "a", "", None], k=300)
    values = [
        rng.choice([rng.random(), rng.random(), 0.0, -0.0, -INF, None]) for _ in keys
    ]
    return [*zip(keys, values, range(300)), ("alone", 1.0, 300)]


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_and_unsliced_results_match(spark, tiny_slices, rows, descending):
    df = make_dataframe(spark, rows, SCHEMA)

    def build_groupings(*order_by: str) -> list[OrderedGroups]:
        sliced = OrderedGroups.measure(df, ["key"], order_by)
        unsliced = OrderedGroups(["key"], order_by)
        assert len(sliced.cuts.values) > 50
        return [
            groups.descending() if descending else groups
            for groups in (sliced, unsliced)
        ]

    assert_same_rows(
        *(groups.tally(df, ties=count("*")) for groups in build_groupings("value"))
    )
    assert_same_rows(
        *(groups.with_previous(df, "id") for groups in build_groupings("value", "id"))
    )


def test_medians_are_exact(spark, tiny_slices, rows):
    finite_rows = [row for row in rows if row[1] not in (None, -INF)]
    expected = []
    for key in {row[0] for row in finite_rows}:
        values = [row[1] for row in finite_rows if row[0] == key]
        expected.append((key, len(values), statistics.median(values), max(values)))
    assert_same_rows(
        exact_medians(make_dataframe(spark, finite_rows, SCHEMA), ["key"], "value"),
        expected,
    )


def test_slicing_splits_hot_key_despite_ties_and_rarely_splits_small_groups(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(1_000_000).withColumns({"key": key, "tie": lit(0)})
    groups = OrderedGroups.measure(df, ["key"], ["tie", "id"])
    sliced_df = groups.cuts.with_slice(df).drop("tie", "id")
    slice_sizes = sliced_df.groupBy(*sliced_df.columns).count()
    assert slice_sizes.agg(F.max("count")).first()[0] <= 200_000
    assert slice_sizes.count() <= 1001 + len(groups.cuts.values)


def test_small_groups_are_not_sliced(spark, rows):
    df = make_dataframe(spark, rows, SCHEMA)
    assert OrderedGroups.measure(df, ["key"], ["value"]).cuts is None
    assert OrderedGroups.measure(df.limit(0), ["key"], ["value"]).cuts is None
