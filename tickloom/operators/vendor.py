"""Operators that unpivot wide vendor frames (one column per ticker and field) into long bars.

Each download's header is resolved once to the cell positions of the requested tickers. Rows are
then read by position, so the cost per bar does not depend on the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_repeat,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    translate,
    upper,
    when,
)

from tickloom.functions.casts import as_date
from tickloom.functions.text import leading_date, parse_number, strip
from tickloom.operators.universe import with_requested_tickers
from tickloom.schemas import BAR_COLUMNS, DOWNLOADS_SCHEMA, MEASURES


def plan_downloads(downloads: DataFrame) -> DataFrame:
    """Resolve each download's requested ``tickers``, ``layout``, ``status`` and column mapping.

    ``column_tickers`` and ``column_fields`` give each column's ticker and field, regardless of
    header level order. ``sent`` lists the requested tickers present in the frame; it is empty
    unless the status is ``ok``.
    """
    tickers = col("tickers")
    level_0 = col("header.level_0")
    level_1 = col("header.level_1")
    level_0_has_ticker = size(array_intersect(tickers, transform(level_0, upper))) > 0
    layout = (
        when(forall(level_1, isnull), "flat")
        .when(level_0_has_ticker, "ticker_first")
        .otherwise("field_first")
    )
    is_flat = col("layout") == "flat"
    is_ticker_first = col("layout") == "ticker_first"
    single_ticker = when(size(tickers) == 1, get(tickers, 0))
    column_tickers = (
        when(is_flat, array_repeat(single_ticker, size(level_0)))
        .when(is_ticker_first, level_0)
        .otherwise(level_1)
    )
    column_fields = when(is_ticker_first, level_1).otherwise(level_0)
    status = (
        when(size(tickers) == 0, "no_tickers")
        .when(is_flat & (size(tickers) > 1), "flat_needs_one_ticker")
        .when(~is_flat & (size("sent") == 0), "no_usable_ticker")
        .otherwise("ok")
    )
    header_columns = {"column_tickers": column_tickers, "column_fields": column_fields}
    return (
        with_requested_tickers(downloads)
        .withColumn("layout", layout)
        .withColumns(header_columns)
        .withColumn("sent", array_intersect(tickers, "column_tickers"))
        .select(
            "download_id",
            "tickers",
            "layout",
            status.alias("status"),
            "sent",
            *header_columns,
        )
    )


def _resolve_cell_positions(plans: DataFrame) -> DataFrame:
    """Return each measure's cell index (null if absent) per download and ticker in ``sent``."""
    # Append ``sent`` to the header's tickers, so an index >= width identifies a requested ticker.
    entries = arrays_zip(
        concat("column_tickers", "sent").alias("ticker"), "column_fields"
    )
    width = size("column_fields").alias("width")
    header_entries = plans.select(
        "download_id", width, posexplode(entries).alias("index", "entry")
    )
    field = translate(lower(strip(col("entry.column_fields"))), " ", "_")
    first_index = {name: F.min(when(field == name, col("index"))) for name in MEASURES}
    first_index["adj_close"] = coalesce(first_index["adj_close"], first_index["close"])
    is_requested = bool_or(col("index") >= col("width")).alias("is_wanted")
    return (
        header_entries.groupBy("download_id", "entry.ticker")
        .agg(is_requested, *(index.alias(name) for name, index in first_index.items()))
        .where("is_wanted")
    )


def _look_up_cells(download_rows: DataFrame, positions: DataFrame) -> DataFrame:
    rows = download_rows.select(
        "download_id", leading_date(col("bar_time")).alias("date"), "cells"
    ).where(isnotnull("date"))
    bars = rows.join(positions, "download_id").withColumns(
        {name: parse_number(get("cells", name)) for name in MEASURES}
    )
    return bars.where(isnotnull("close")).select("download_id", *BAR_COLUMNS)


def unpivot_to_bars(plans: DataFrame, download_rows: DataFrame) -> DataFrame:
    """Return one bar per frame row and ticker with a date and a close, keeping duplicates.

    Frame rows are never grouped, so adaptive query execution (AQE) can split the skewed join
    partition of a very large download.
    """
    return _look_up_cells(download_rows, _resolve_cell_positions(plans))


def wide_to_long(
    wide_df: DataFrame, tickers: Sequence[str], separator: str = "|"
) -> DataFrame:
    """Unpivot a wide DataFrame into bars, raising ``ValueError`` if it fails download validation.

    Columns are named like ``ABC|Close``, ``Close|ABC`` or, for a single ticker, ``Close``. The
    date column is ``date`` or ``datetime`` (case-insensitive), falling back to the first column.
    """
    levels = [(*name.split(separator), None)[:2] for name in wide_df.columns]
    normalized_names = [level_0.strip().lower() for level_0, _ in levels]
    date_index = next(
        (
            normalized_names.index(name)
            for name in ("date", "datetime")
            if name in normalized_names
        ),
        0,
    )
    renamed_df = wide_df.toDF(*(f"column_{index}" for index in range(len(levels))))
    date_column = renamed_df.columns[date_index]
    del levels[date_index]
    cells = (col(name).cast("string") for name in renamed_df.drop(date_column).columns)
    rows = renamed_df.select(
        lit(0).alias("download_id"),
        as_date(renamed_df, date_column).cast("string").alias("bar_time"),
        array(*cells).alias("cells"),
    )
    request = {"download_id": 0, "arg_tickers": list(tickers), "header": levels}
    plans = plan_downloads(
        wide_df.sparkSession.createDataFrame([request], DOWNLOADS_SCHEMA)
    )
    if (status := plans.first().status) != "ok":
        raise ValueError(f"The frame cannot be reshaped: {status}")
    # Safe to broadcast: one row per ticker in the schema, regardless of the input's row count.
    return _look_up_cells(rows, broadcast(_resolve_cell_positions(plans))).drop(
        "download_id"
    )


def audit_downloads(plans: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each download's status, bar count and requested tickers that produced no bars."""
    # collect_set is bounded because all of a download's tickers come from a single header row.
    # Group by a struct: grouping by the plain id would reuse the upstream join's partitioning,
    # which would stop Spark from splitting the skewed partition of a very large download.
    download_stats = (
        bars.groupBy(struct("download_id").alias("download"))
        .agg(count("*").alias("bar_rows"), collect_set("ticker").alias("delivered"))
        .withColumn("download_id", col("download.download_id"))
    )
    return plans.join(download_stats, "download_id", "left").select(
        "download_id",
        "layout",
        "status",
        size("tickers").alias("requested"),
        coalesce("bar_rows", lit(0)).alias("bar_rows"),
        coalesce(array_except("tickers", "delivered"), "tickers").alias(
            "empty_tickers"
        ),
    )
