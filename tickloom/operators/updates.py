"""Applying a feed of new and corrected bars to stored history.

Every rule here picks a greatest row, so arrival order, batching and redelivery do not matter.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.functions.performance import date_ordered_window
from tickloom.operators.bars import (
    deduplicate_bars,
    is_usable,
    cast_bars,
    filter_usable_bars,
)
from tickloom.operators.ordered import OrderedGroups, greatest_per_key
from tickloom.schemas import BAR_COLUMNS, BAR_KEY, MEASURES
from tickloom.settings import FeatureSettings
from tickloom.sources.scratch import materialize

VERSION_ORDER = ("fetched_at", "update_id")
VERSIONED_BAR_COLUMNS = (*BAR_COLUMNS, "update_id", "fetched_at")

# The most keys of bars that are sent to every task: some tens of megabytes.
MAX_BROADCAST_BARS = 500_000


def filter_usable_updates(updates: DataFrame) -> DataFrame:
    """The typed updates that have a date, a ticker and a finite close."""
    return filter_usable_bars(updates).select(*VERSIONED_BAR_COLUMNS)


def filter_rejected_updates(updates: DataFrame) -> DataFrame:
    """The other updates, with the columns that they are ``missing``."""
    absent = (when(isnull(name), name) for name in ("date", "ticker", "close"))
    rejected = cast_bars(updates).where(~is_usable())
    return rejected.select(
        *VERSIONED_BAR_COLUMNS, concat_ws(",", *absent).alias("missing")
    )


def to_initial_versions(bars: DataFrame) -> DataFrame:
    """Clean bars as versions that any update replaces."""
    unknown = lit(None)
    return bars.withColumns(
        {"update_id": unknown.cast("bigint"), "fetched_at": unknown.cast("timestamp")}
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Per ticker and date, the version fetched last; ties go to the greatest ``update_id``."""
    measures = (name for name in MEASURES if name in versions.columns)
    return greatest_per_key(versions, BAR_KEY, (*VERSION_ORDER, *measures))


def upsert_versions(stored: DataFrame, usable: DataFrame) -> DataFrame:
    """The newest of stored and updated versions, with only the measures that ``stored`` has."""
    return get_latest_versions(stored.union(usable.select(*stored.columns)))


def merge_updates(stored: DataFrame, usable: DataFrame) -> DataFrame:
    """Upsert usable updates into stored versions, keeping their ``change`` column right.

    ``change`` is ``kept``, ``replaced`` or ``inserted``, relative to the history first stored.
    """
    both = stored.unionByName(usable.withColumn("change", lit("inserted")))
    merged = both.groupBy(*BAR_KEY).agg(
        F.max(struct(*VERSION_ORDER, *MEASURES)).alias("newest"),
        bool_or(col("change") != "inserted").alias("in_history"),
    )
    change = (
        when(isnull("update_id"), "kept")
        .when(col("in_history"), "replaced")
        .otherwise("inserted")
    )
    return merged.select("*", "newest.*").select(
        *VERSIONED_BAR_COLUMNS, change.alias("change")
    )


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Each ticker's ``count`` latest bars, from a table with one row per ticker and date."""
    age = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    return bars.withColumn("age", age).where(col("age") <= count).drop("age")


def get_bars_with_lookback(bars: DataFrame, after: date, lookback: int) -> DataFrame:
    """The bars dated ``after`` a day, and the earlier ones that their features need."""
    is_new = col("date") > after
    return get_latest_bars(bars.where(~is_new), lookback).union(bars.where(is_new))


def bars_near_updates(
    bars: DataFrame, usable: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """The bars needed to recompute the features that updates affect, those with ``is_stale``.

    ``bars`` already holds the updates. Windows count bars, so their keys alone first tell how far
    back each ticker has to go; whole bars are read only from there on. Runs jobs.
    """
    updated = materialize(usable.select(*BAR_KEY).distinct(), "updated-bars")
    firsts = updated.groupBy("ticker").agg(F.min("date").alias("first_update"))
    leading = bars.select(*BAR_KEY).join(firsts, "ticker").where("date <= first_update")
    context = get_latest_bars(leading, settings.horizon + settings.lookback)
    starts = materialize(
        context.groupBy("ticker").agg(F.min("date").alias("start")), "starts"
    )
    recent = bars.where(col("date") >= starts.agg(F.min("start")).first()[0])
    reach = date_ordered_window(["ticker"]).rowsBetween(
        1 - settings.lookback, settings.horizon
    )
    marked = (
        recent.join(starts, "ticker")
        .where("date >= start")
        .join(updated.withColumn("is_updated", lit(True)), list(BAR_KEY), "left")
        .select(
            *bars.columns, (F.count("is_updated").over(reach) > 0).alias("is_stale")
        )
    )
    return materialize(marked, "bars-near-updates")


def _get_bars_before_update(raw: DataFrame, usable: DataFrame) -> DataFrame:
    """The clean bars that have an update. If those are few, no other rows are shuffled."""
    updated = materialize(usable.select(*BAR_KEY).distinct(), "updated-bars")
    if updated.count() <= MAX_BROADCAST_BARS:
        return deduplicate_bars(
            raw.join(broadcast(updated), list(BAR_KEY), "left_semi")
        )
    return deduplicate_bars(raw).join(updated, list(BAR_KEY), "left_semi")


def build_revision_history(raw: DataFrame, usable: DataFrame) -> DataFrame:
    """Every distinct successive state of each updated bar, with the time span it was valid for.

    ``raw`` holds the usable bars from before the feed, repeats included.
    """
    # A bar that is polled all day has no bound on its updates, so they may be ordered in slices.
    timeline = OrderedGroups.measure(usable, BAR_KEY, VERSION_ORDER)
    entries = (
        to_initial_versions(_get_bars_before_update(raw, usable))
        .unionByName(usable)
        .distinct()
        .select(*BAR_KEY, *VERSION_ORDER, struct(*MEASURES).alias("state"))
    )
    changes = (
        timeline.with_previous(entries, "state")
        .where(~col("state").eqNullSafe(col("previous_state")))
        .select(*entries.columns)
    )
    newest_first = timeline.descending().with_previous(changes, "fetched_at")
    return newest_first.select(
        *BAR_KEY,
        "state.*",
        (col("rows_total") - col("rows_before")).cast("int").alias("version"),
        col("fetched_at").alias("valid_from"),
        col("previous_fetched_at").alias("valid_to"),
        (col("rows_before") == 0).alias("is_current"),
    )
