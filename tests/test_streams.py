"""Check that streaming output is independent of batching, failures and restarts."""

from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.market import to_price_updates
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    connect_duckdb,
    day,
    make_dataframe,
    to_tuples,
    write_files,
    write_parquet,
)
from tickloom.queries import streams, streams_sql
from tickloom.queries.inputs import train_and_save_default_model
from tickloom.schemas import BARS_SCHEMA, PORTFOLIO_RETURNS_SCHEMA, PRICE_UPDATES_SCHEMA
from tickloom.settings import Settings, StorageSettings, StreamSettings
from tickloom.sources.partitioned import PartitionedTable
from tickloom.streaming import bars, feeds, monitoring, signals

ONE_FILE_PER_BATCH_SETTINGS = Settings(
    storage=StorageSettings(buckets=3),
    stream=StreamSettings(files_per_batch=1, batches_per_compaction=3),
)


def _run_stream_with_crash(
    spark, start_stream, feed_path: str, base_dir: Path, args_before=(), args_after=()
):
    """Stream the feed as three files, crashing once between the second batch's write and commit."""
    rows = pq.read_table(feed_path)
    landing_dir = base_dir / "landing.parquet"
    batch_size = len(rows) // 3 + 1
    landing_dir.mkdir()

    def write_input_file(index: int) -> None:
        pq.write_table(
            rows.slice(index * batch_size, batch_size), landing_dir / f"{index}.parquet"
        )

    def process_available() -> None:
        paths = map(
            str,
            (
                *args_before,
                landing_dir,
                *args_after,
                base_dir / "table",
                base_dir / "checkpoint",
            ),
        )
        start_stream(spark, *paths, ONE_FILE_PER_BATCH_SETTINGS).awaitTermination()

    def start_with_crash(stream, process_batch, *args, original_start=feeds.start):
        def process_and_crash(batch_df, batch_id) -> None:
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_start(stream, process_and_crash, *args)

    write_input_file(0)
    process_available()
    assert not PartitionedTable.open(spark, str(base_dir / "table")).read().isEmpty()
    write_input_file(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feeds, "start", start_with_crash)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            process_available()
    write_input_file(2)
    process_available()
    return PartitionedTable.open(spark, str(base_dir / "table")).read()


@pytest.mark.parametrize(
    ("follow", "feed", "statement"),
    [
        (bars.follow_latest_bars, "price_updates", "STREAM_LATEST_BARS"),
        (bars.follow_price_files, "price_files", "STREAM_PRICE_FILES"),
        (monitoring.follow_feed_activity, "price_updates", "STREAM_FEED_ACTIVITY"),
        (
            monitoring.follow_prediction_quality,
            "predictions",
            "STREAM_PREDICTION_QUALITY",
        ),
        (
            monitoring.follow_portfolio_risk,
            "portfolio_returns",
            "STREAM_PORTFOLIO_RISK",
        ),
    ],
)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, follow, feed, statement
):
    result_df = _run_stream_with_crash(
        spark, follow, f"{odd_dir}/{feed}.parquet", tmp_path
    )
    with connect_duckdb(odd_dir) as connection:
        assert_matches_sql(
            result_df.drop("change"), connection, getattr(streams_sql, statement)
        )
    for partition_dir in (tmp_path / "checkpoint/ledger").glob("part=*"):
        assert len(list(partition_dir.glob("*.parquet"))) == 1


def test_in_order_returns_update_portfolio_risk_incrementally(spark, odd_dir, tmp_path):
    returns = pq.read_table(f"{odd_dir}/portfolio_returns.parquet")
    landing_dir, table_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "table", "checkpoint")
    )
    landing_dir.mkdir()
    for start, end in pairwise((0, 1, 3, 7, 60, 999)):
        date_filter = (pc.field("date") >= day(start)) & (pc.field("date") < day(end))
        pq.write_table(returns.filter(date_filter), landing_dir / f"{start}.parquet")
        paths = map(str, (landing_dir, table_dir, checkpoint_dir))
        monitoring.follow_portfolio_risk(spark, *paths).awaitTermination()
    with connect_duckdb(odd_dir) as connection:
        risk_df = PartitionedTable.open(spark, str(table_dir)).read()
        assert_matches_sql(risk_df, connection, streams_sql.STREAM_PORTFOLIO_RISK)


def test_signals_reflect_corrections_of_any_age_after_restart(spark, odd_dir, tmp_path):
    feed_path = f"{odd_dir}/price_updates.parquet"
    history_args = [f"{odd_dir}/prices.parquet"]
    signals_df = _run_stream_with_crash(
        spark, signals.follow_trend_signals, feed_path, tmp_path, history_args
    )
    with connect_duckdb(odd_dir) as connection:
        assert_matches_sql(signals_df, connection, streams_sql.STREAM_TREND_SIGNALS)


def test_forecasts_match_single_batch_run_after_restart(spark, odd_dir, tmp_path):
    feed_path = f"{odd_dir}/price_updates.parquet"
    history_args = [f"{odd_dir}/prices.parquet"]
    model_path = train_and_save_default_model(spark, odd_dir)
    forecasts_df = _run_stream_with_crash(
        spark, signals.follow_forecasts, feed_path, tmp_path, history_args, [model_path]
    )
    assert_same_rows(forecasts_df, streams.stream_model_inference(spark, odd_dir))


@pytest.mark.parametrize("stream", ["signals", "risk"])
def test_small_batch_write_size_is_independent_of_table_size(spark, tmp_path, stream):
    def write_and_process_batch(
        base_dir: Path, key_count: int, day_offset: int
    ) -> None:
        input_path = base_dir / "landing" / f"{day_offset}.parquet"
        paths = [
            str(base_dir / name)
            for name in ("landing", "kept/table", "kept/checkpoint")
        ]
        if stream == "risk":
            rows = [(n, "s", day(day_offset), 0.1) for n in range(key_count)]
            write_parquet(input_path, rows, PORTFOLIO_RETURNS_SCHEMA)
            monitoring.follow_portfolio_risk(spark, *paths).awaitTermination()
        else:
            rows = [bar(day_offset, f"T{n}", 1.0 + n) for n in range(key_count)]
            write_parquet(input_path, to_price_updates(rows), PRICE_UPDATES_SCHEMA)
            history_path = write_parquet(base_dir / "prices.parquet", rows, BARS_SCHEMA)
            signals.follow_trend_signals(spark, history_path, *paths).awaitTermination()

    def measure_bytes_written(key_count: int) -> int:
        base_dir = tmp_path / str(key_count)
        write_and_process_batch(base_dir, key_count, 0)
        files_before = set(base_dir.glob("kept/**/*.parquet"))
        write_and_process_batch(base_dir, 3, 1)
        assert (
            PartitionedTable.open(spark, f"{base_dir}/kept/table").read().count()
            == key_count
        )
        return sum(
            path.stat().st_size
            for path in set(base_dir.glob("kept/**/*.parquet")) - files_before
        )

    assert (
        0
        < measure_bytes_written(20_000)
        == pytest.approx(measure_bytes_written(3), rel=0.01)
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    landing_dir, table_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "table", "checkpoint")
    )
    landing_dir.mkdir()
    settings = Settings(stream=StreamSettings(interval="100 milliseconds"))
    query = bars.follow_latest_bars(
        spark, str(landing_dir), str(table_dir), str(checkpoint_dir), settings
    )
    try:
        for update in to_price_updates([bar(0, "A", 1.0), bar(0, "a", 2.0)]):
            make_dataframe(spark, [update], PRICE_UPDATES_SCHEMA).write.parquet(
                str(landing_dir), mode="append"
            )
            query.processAllAvailable()
            stored_df = PartitionedTable.open(spark, str(table_dir)).read()
            assert to_tuples(stored_df.select("ticker", "update_id")) == [
                ("A", update[0])
            ]
    finally:
        query.stop()


def test_landing_dir_files_are_loaded_or_reported_as_skipped(spark, tmp_path):
    # Both CSV exports are synthetic.
    csv_template = "date,ticker,open,high,low,close,volume\n2024-01-02,a,1,1,1,{},{}\n"
    landing_dir, table_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "table", "checkpoint")
    )
    initial_files = {"x 1.csv": csv_template.format(5, 10), "bad.csv": "date"}
    for files in (initial_files, {"y/2.csv": csv_template.format(6, 20)}):
        write_files(landing_dir, files)
        bars.follow_price_files(
            spark, str(landing_dir), str(table_dir), str(checkpoint_dir)
        ).awaitTermination()
    stored_df = PartitionedTable.open(spark, str(table_dir)).read()
    assert to_tuples(stored_df.select("ticker", "close", "source_file")) == [
        ("A", 6.0, "y/2.csv")
    ]
    skipped_df = PartitionedTable.open(spark, f"{table_dir}.skipped").read()
    assert to_tuples(skipped_df) == [
        ("bad.csv", "missing_columns", "ticker,open,high,low,close,volume")
    ]
