"""Exact, skew-tolerant ordered aggregations over groups of any size.

A window function processes each group in a single task. That works for a series with one row per
date, but not for the scores of a very large run or the updates of a bar polled all day.
``OrderedGroups`` checks group sizes first. If a group is too large, it range-partitions the rows
into slices, applies the window per slice, and adds a carry-over row to each slice with the
aggregates of the preceding slices.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    from_json,
    get,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tickloom.functions.clock import INSTANT_FORMAT

# Session config key for the maximum number of rows of one group processed by a single task.
MAX_GROUP_ROWS_SETTING = "spark.tickloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "200000"

# Boundaries are sampled at random, so keep the average slice well below the per-task limit.
_SLICES_PER_FULL_TASK = 8
_MAX_SLICES = 50_000

SLICE = "_slice"
_POSITION = "_position"
_CARRY_OVER = "_carried"
_TIMESTAMP_OPTIONS = {"timestampFormat": INSTANT_FORMAT, "timeZone": "UTC"}


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of ``order_cols`` per key, with nulls sorting lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    max_per_key = rows.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_best"))
    return max_per_key.select(*keys, "_best.*")


def _get_max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, _DEFAULT_MAX_GROUP_ROWS)
    )


def _compute_group_sizes(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    largest, total = sizes.agg(F.max("_size"), F.sum("_size")).first()
    return largest or 0, total or 0


def repartition_if_small(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` so later per-group steps share one shuffle. Triggers a Spark job.

    If any group is too large for one task, return the input unchanged so it can be reduced first.
    """
    largest, _ = _compute_group_sizes(rows, keys)
    if largest > _get_max_group_rows(rows):
        return rows
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries: sorted JSON ``values`` of the sort key ``position``, of type ``kind``.

    Boundaries come from a random sample of rows. They affect only load balancing, never results.
    They are embedded in the plan as literals, so slicing is deterministic across task retries.
    """

    position: Column
    kind: DataType
    values: list[dict]

    @classmethod
    def draw(cls, rows: DataFrame, position: Column, fraction: float) -> "Cuts":
        """Sample about ``fraction`` of the rows as boundaries. The caller must bound their count."""
        sampled = rows.select(position.alias("cut")).sample(min(fraction, 1.0), seed=0)
        cuts_json = to_json(sort_array(collect_list("cut")), _TIMESTAMP_OPTIONS)
        return cls(
            position,
            sampled.schema["cut"].dataType,
            json.loads(sampled.agg(cuts_json).first()[0]),
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, the number of boundaries at or before its position.

        Uses a binary search that determines one bit of the ID per step.
        """
        rows = rows.withColumns({_POSITION: self.position, SLICE: lit(0)})
        for power in reversed(range(len(self.values).bit_length())):
            midpoints_json = json.dumps(self.values[2**power - 1 :: 2 ** (power + 1)])
            midpoints = from_json(
                lit(midpoints_json), ArrayType(self.kind), _TIMESTAMP_OPTIONS
            )
            bit = when(get(midpoints, SLICE) <= col(_POSITION), 1).otherwise(0)
            rows = rows.withColumn(SLICE, 2 * col(SLICE) + bit)
        return rows.drop(_POSITION)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_before(name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(name).over(_preceding_rows(window)), lit(0))


def _total(name: str, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(name).over(unbounded_window)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, sorted by ``order`` and sliced at ``cuts`` if a group is too large."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None = None
    direction: Callable[[str], Column] = asc

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Plan the slicing of ``rows`` or any reduction of them. Triggers one or two Spark jobs."""
        limit = _get_max_group_rows(rows)
        largest, total = _compute_group_sizes(rows, keys)
        if largest <= limit:
            return cls(keys, order)
        num_slices = min(math.ceil(_SLICES_PER_FULL_TASK * total / limit), _MAX_SLICES)
        # Sorting by key hash first keeps groups contiguous, so small groups are rarely split.
        position = struct(xxhash64(lit(0), *keys).alias("_group"), *order)
        return cls(keys, order, Cuts.draw(rows, position, num_slices / total))

    def descending(self) -> "OrderedGroups":
        return replace(self, direction=desc)

    def tally(self, rows: DataFrame, *extra: Column, **counts: Column) -> DataFrame:
        """Aggregate ``counts`` and ``extra`` per group and distinct sort key.

        Each count also gets ``<count>_before``, its exclusive running sum within the group, and
        ``<count>_total``. Ties are partially aggregated before the shuffle, so they cause no skew.
        """
        return self._scan(self._tallies(rows, extra, counts), rows, counts, [])

    def tally_per_slice(
        self, rows: DataFrame, *extra: Column, **counts: Column
    ) -> DataFrame:
        """Aggregate like ``tally``, but add a ``SLICE`` column and reset the sums in each slice.

        No state is carried between slices, which avoids a second pass over ``rows``.
        """
        aggregated = self._tallies(rows, extra, counts)
        sliced = (
            self.cuts.with_slice(aggregated)
            if self.cuts
            else aggregated.withColumn(SLICE, lit(0))
        )
        return replace(self, keys=(SLICE, *self.keys), cuts=None)._scan(
            sliced, rows, counts, []
        )

    def with_previous(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``previous_<column>``, ``rows_before`` and ``rows_total``. Assumes no ties."""
        with_count = rows.withColumn("rows", lit(1))
        return self._scan(with_count, rows, {"rows": F.count("*")}, [column]).drop(
            "rows"
        )

    def _tallies(
        self, rows: DataFrame, extra: Sequence[Column], counts: Mapping[str, Column]
    ) -> DataFrame:
        aggregates = [count.alias(name) for name, count in counts.items()]
        return rows.groupBy(*self.keys, *self.order).agg(*aggregates, *extra)

    def _scan(
        self,
        rows: DataFrame,
        source: DataFrame,
        counts: Mapping[str, Column],
        lag_cols: Sequence[str],
    ) -> DataFrame:
        """Add running sums, totals and lagged values to ``rows``.

        ``counts`` and ``lag_cols`` must also resolve against ``source`` to build carry-over rows.
        """
        order = list(map(self.direction, self.order))

        def build_running_cols(window: WindowSpec) -> dict[str, Column]:
            sums = {f"{name}_before": _sum_before(name, window) for name in counts}
            return sums | {
                f"previous_{name}": lag(name).over(window) for name in lag_cols
            }

        if self.cuts is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*order)
            totals = {f"{name}_total": _total(name, group_window) for name in counts}
            return rows.withColumns(totals | build_running_cols(group_window))
        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy(
            desc(_CARRY_OVER), *order
        )
        totals = {
            f"{name}_total": first(f"{name}_total").over(_preceding_rows(slice_window))
            for name in counts
        }
        return (
            self.cuts.with_slice(rows)
            .withColumn(_CARRY_OVER, lit(False))
            .unionByName(
                self._carried_rows(source, counts, lag_cols), allowMissingColumns=True
            )
            .withColumns(totals | build_running_cols(slice_window))
            .where(~col(_CARRY_OVER))
            .drop(SLICE, _CARRY_OVER)
        )

    def _carried_rows(
        self, source: DataFrame, counts: Mapping[str, Column], lag_cols: Sequence[str]
    ) -> DataFrame:
        """Build a carry-over row per slice with the preceding slices' aggregates and group totals."""
        last_by = min_by if self.direction is desc else max_by
        sliced = self.cuts.with_slice(source)
        summaries = sliced.groupBy(SLICE, *self.keys).agg(
            *(count.alias(name) for name, count in counts.items()),
            *(last_by(name, struct(*self.order)).alias(name) for name in lag_cols),
        )
        group_window = Window.partitionBy(*self.keys).orderBy(self.direction(SLICE))
        return summaries.select(
            SLICE,
            *self.keys,
            lit(True).alias(_CARRY_OVER),
            *(_total(name, group_window).alias(f"{name}_total") for name in counts),
            *(_sum_before(name, group_window).alias(name) for name in counts),
            *(lag(name).over(group_window).alias(name) for name in lag_cols),
        )


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``samples``, exact ``median`` and ``maximum`` of a non-null column per key.

    Unlike Spark's ``median``, this does not hold all values of a group in one task's memory.
    """
    ranked = OrderedGroups.measure(rows, keys, [value_col]).tally(
        rows, ties=F.count("*")
    )
    midpoint = col("ties_total") / 2
    lower = F.min(when(col("ties_before") + col("ties") >= midpoint, col(value_col)))
    upper = F.max(when(col("ties_before") <= midpoint, col(value_col)))
    return ranked.groupBy(*keys).agg(
        F.sum("ties").alias("samples"),
        when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias("median"),
        F.max(value_col).alias("maximum"),
    )
