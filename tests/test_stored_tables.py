"""Tests for in-place table updates: upserts, replays, and crash recovery at each step."""

import contextlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.market import to_price_updates, make_mean_reverting_bars
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    connect_duckdb,
    day,
    make_dataframe,
    to_tuples,
    write_parquet,
)
from tickloom import schemas
from tickloom.operators.features import build_feature_table
from tickloom.plans import features, updates
from tickloom.queries import features_sql, prices_sql
from tickloom.settings import FeatureSettings, Settings
from tickloom.sources.filesystem import move_files
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable

SCHEMA = "date date, value int"
MONTHLY_LAYOUT = PartitionLayout("date", period="month")


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextlib.contextmanager
def stop_while_publishing(path: str):
    """Simulate a crash after old partitions are cleared but before new ones are written."""
    original_write = PartitionedTable._write

    def truncate_and_crash(table, df, target, **options):
        if target != path:
            return original_write(table, df, target, **options)
        for (part,) in df.select("part").distinct().collect():
            df.drop("part").limit(0).write.parquet(
                f"{path}/part={part}", mode="overwrite"
            )
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_write", truncate_and_crash)
        yield


def _list_parquet_files(table_path: str) -> set[Path]:
    return set(Path(table_path).glob("part=*/*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    df = make_dataframe(
        spark, [(day(0), 1), (day(1), 2), (day(40), 3), (day(70), 4)], SCHEMA
    )
    return PartitionedTable.create(df, str(tmp_path / "table"), MONTHLY_LAYOUT)


def test_replace_keys_can_empty_a_partition_and_skips_unaffected_ones(spark, table):
    files_before = _list_parquet_files(table.path)
    keys_df = make_dataframe(spark, [(day(1),), (day(2),), (day(40),)], "date date")
    table.replace_keys(keys_df, make_dataframe(spark, [(day(2), 5)], SCHEMA))
    reopened = PartitionedTable.open(spark, table.path)
    assert_same_rows(reopened.read(), [(day(0), 1), (day(2), 5), (day(70), 4)])
    assert {
        path.parent.name for path in files_before & _list_parquet_files(table.path)
    } == {"part=202403"}
    assert_same_rows(spark.read.parquet(table.path).drop("part"), table.read())


def test_add_distinct_handles_null_dates_and_empty_batches(spark, table):
    for rows in ([(None, 5)], [], [(None, 5), (None, 6)]):
        table.add_distinct(make_dataframe(spark, rows, SCHEMA))
    assert sorted(value for _, value in to_tuples(table.read())) == [1, 2, 3, 4, 5, 6]


def test_next_write_recovers_interrupted_commit(spark, table):
    with stop_while_publishing(table.path):
        table.add_distinct(make_dataframe(spark, [(day(2), 5)], SCHEMA))
    with pytest.raises(RuntimeError, match="half changed"):
        table.read()
    table.add_distinct(make_dataframe(spark, [(day(71), 6)], SCHEMA))
    assert sorted(value for _, value in to_tuples(table.read())) == [1, 2, 3, 4, 5, 6]


@pytest.fixture
def spread_table(spark, tmp_path) -> PartitionedTable:
    df = make_dataframe(spark, [(day(i % 60), i) for i in range(600)], SCHEMA)
    path = str(tmp_path / "spread")
    return PartitionedTable.create(
        df.repartition(3), path, MONTHLY_LAYOUT, balanced=True
    )


def test_balanced_input_is_written_without_repartitioning(spread_table):
    assert len(_list_parquet_files(spread_table.path)) == 3 * 2


def test_rewrite_transforms_only_matching_keys(spark, spread_table):
    rows_before = to_tuples(spread_table.read())
    seen_rows = []

    def capture_rows(matched_df):
        seen_rows.extend(to_tuples(matched_df))
        return matched_df

    spread_table.rewrite(
        make_dataframe(spark, [(day(7), 7)], SCHEMA), capture_rows, ["date", "value"]
    )
    assert seen_rows == [(day(7), 7)]
    assert_same_rows(spread_table.read(), rows_before)


def test_saturated_key_filter_causes_no_data_loss(spark, spread_table, monkeypatch):
    monkeypatch.setattr("tickloom.operators.key_filter._FILTER_WORDS", 1)
    spread_table.append(
        make_dataframe(spark, [(None, 1), (day(0), None), (day(30), 30)], SCHEMA)
    )
    deleted_rows = [(day(i), i) for i in range(25)]
    expected = [
        row for row in to_tuples(spread_table.read()) if row not in deleted_rows
    ]
    spread_table.replace_keys(
        make_dataframe(spark, [*deleted_rows, (None, 1)], SCHEMA),
        spread_table.no_rows(),
    )
    assert_same_rows(spread_table.read(), expected)


def test_crash_between_staged_file_moves_causes_no_data_loss(spark, spread_table):
    def move_first_and_crash(session, names, source, target):
        move_files(session, [names[0]], source, target)
        raise SimulatedCrash

    expected = [row for row in to_tuples(spread_table.read()) if row[0] != day(0)] + [
        (day(0), -1)
    ]
    updates_df = make_dataframe(spark, [(day(0), -1)], SCHEMA)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tickloom.sources.partitioned.move_files", move_first_and_crash)
        spread_table.replace_keys(updates_df.select("date"), updates_df)
    with pytest.raises(RuntimeError, match="half changed"):
        spread_table.read()
    spread_table.append(spread_table.no_rows())
    assert_same_rows(spread_table.read(), expected)


def test_upsert_exposes_latest_version_and_compaction_drops_older_ones(
    spark, table, tmp_path
):
    layout = PartitionLayout("date", buckets=1, key=["date"])
    keyed_table = PartitionedTable.open_or_start(
        spark, str(tmp_path / "keyed"), SCHEMA, layout
    )
    keyed_table.upsert(make_dataframe(spark, [(day(0), 9), (day(1), 2)], SCHEMA))
    for compact, stored_count in ((False, 3), (True, 2)):
        keyed_table.upsert(
            make_dataframe(spark, [(day(0), stored_count)], SCHEMA), compact
        )
        assert_same_rows(keyed_table.read(), [(day(0), stored_count), (day(1), 2)])
        assert spark.read.parquet(keyed_table.path).count() == stored_count
    with pytest.raises(ValueError, match="without a key"):
        table.upsert(table.no_rows())


@pytest.mark.parametrize("count", [0, 2, 5000])
def test_lookup_returns_matching_rows_for_any_key_count(spark, table, count):
    keys_df = make_dataframe(
        spark, [(day(offset),) for offset in range(1, count)], "date date"
    )
    expected = [row for row in to_tuples(table.read()) if day(1) <= row[0] < day(count)]
    assert_same_rows(table.look_up(keys_df), expected)


def test_directory_with_unmanaged_data_is_rejected(spark, tmp_path):
    write_parquet(tmp_path / "theirs.parquet", [(day(0), 1)], SCHEMA)
    with pytest.raises(FileExistsError):
        PartitionedTable.open_or_start(spark, str(tmp_path), SCHEMA, MONTHLY_LAYOUT)
    with pytest.raises(FileNotFoundError, match="stored table"):
        PartitionedTable.open(spark, str(tmp_path))


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    feed = pq.read_table(f"{odd_dir}/price_updates.parquet").sort_by("fetched_at")
    pq.write_table(feed[:150], tmp_path / "older")
    pq.write_table(feed[150:], tmp_path / "newer")
    bars_path = str(tmp_path / "bars")
    updates.store_history(spark, f"{odd_dir}/prices.parquet", bars_path)
    with stop_while_publishing(bars_path):
        updates.merge_updates(spark, str(tmp_path / "newer"), bars_path)
    for batch in ("newer", "older", "older"):
        merged_df = updates.merge_updates(spark, str(tmp_path / batch), bars_path)
    invalid_updates_sql = """
        SELECT DISTINCT update_id FROM price_updates
        WHERE date IS NULL OR ticker IS NULL OR isfinite(close) IS NOT TRUE
    """
    rejected_df = (
        PartitionedTable.open(spark, f"{bars_path}.rejected").read().select("update_id")
    )
    with connect_duckdb(odd_dir) as connection:
        assert_matches_sql(
            merged_df.drop("fetched_at"), connection, prices_sql.MERGE_PRICE_UPDATES
        )
        assert assert_matches_sql(rejected_df, connection, invalid_updates_sql) > 0


@pytest.mark.parametrize("stopped_at", ["bars", "features"])
def test_interrupted_refresh_completes_on_retry(spark, odd_dir, tmp_path, stopped_at):
    table_paths = str(tmp_path / "bars"), str(tmp_path / "features")
    feed_path = f"{odd_dir}/price_updates.parquet"
    updates.store_history(spark, f"{odd_dir}/prices.parquet", table_paths[0])
    features.build_features(spark, *table_paths, partitions=3)
    with stop_while_publishing(str(tmp_path / stopped_at)):
        features.refresh_features(spark, feed_path, *table_paths)
    refreshed_df = features.refresh_features(spark, feed_path, *table_paths)
    with connect_duckdb(odd_dir) as connection:
        assert_matches_sql(refreshed_df, connection, features_sql.REFRESH_FEATURES)


def test_refresh_rewrites_only_file_containing_updated_ticker(spark, tmp_path):
    history = [
        row for ticker in "ABCDEFGH" for row in make_mean_reverting_bars(ticker, 0, 6)
    ]
    prices_path = write_parquet(
        tmp_path / "prices.parquet", history, schemas.BARS_SCHEMA
    )
    zero_volume = to_price_updates([bar(5, "A", 1.0, volume=0.0)])
    feed_path = write_parquet(
        tmp_path / "feed.parquet", zero_volume, schemas.PRICE_UPDATES_SCHEMA
    )
    table_paths = str(tmp_path / "bars"), str(tmp_path / "features")
    updates.store_history(spark, prices_path, table_paths[0])
    features.build_features(spark, *table_paths, partitions=4)
    files_before = _list_parquet_files(table_paths[1])
    refreshed_df = features.refresh_features(spark, feed_path, *table_paths)
    assert sorted(row[1] for row in to_tuples(refreshed_df)) == list("BCDEFGH")
    assert (
        len(files_before - _list_parquet_files(table_paths[1])) == 1 < len(files_before)
    )


def test_refresh_rewrites_only_affected_period_partitions(spark, tmp_path):
    histories = [make_mean_reverting_bars(ticker, 0, 140) for ticker in "ABCDEFGH"]
    bars_by_key = {row[:2]: row for history in histories for row in history[:-1]}
    table_paths = str(tmp_path / "bars"), str(tmp_path / "features")
    prices_path = write_parquet(
        tmp_path / "prices.parquet", bars_by_key.values(), schemas.BARS_SCHEMA
    )
    updates.store_history(spark, prices_path, table_paths[0])
    features.build_features(spark, *table_paths, by_period=True)
    # Correcting February 1 affects features back to January 31; March 20, through April 9.
    batches = {
        (202405,): [history[-1] for history in histories],
        (202401, 202402): [bar(31, "A", 5.0)],
        (202403, 202404): [bar(79, "B", 5.0, volume=0.0)],
        (): [],
    }
    for months, rows in batches.items():
        feed_path = write_parquet(
            tmp_path / f"feed {months}",
            to_price_updates(rows),
            schemas.PRICE_UPDATES_SCHEMA,
        )
        files_before = _list_parquet_files(table_paths[1])
        refreshed_df = features.refresh_features(spark, feed_path, *table_paths)
        rewritten_partitions = {
            path.parent.name
            for path in files_before - _list_parquet_files(table_paths[1])
        }
        assert rewritten_partitions == {f"part={month}" for month in months}
        assert not list(tmp_path.rglob("_pending"))
        bars_by_key |= {row[:2]: row for row in rows}
    assert_same_rows(
        refreshed_df,
        build_feature_table(
            make_dataframe(spark, bars_by_key.values(), schemas.BARS_SCHEMA)
        ),
    )


def test_refresh_rejects_mismatched_feature_settings(spark, odd_dir, tmp_path):
    table_paths = str(tmp_path / "bars"), str(tmp_path / "features")
    feed_path = f"{odd_dir}/price_updates.parquet"
    weekly_settings = Settings(FeatureSettings(horizon=5))
    updates.store_history(spark, f"{odd_dir}/prices.parquet", table_paths[0])
    features.build_features(spark, *table_paths, settings=weekly_settings)
    with pytest.raises(ValueError, match="other settings"):
        features.refresh_features(spark, feed_path, *table_paths)
    assert not features.refresh_features(
        spark, feed_path, *table_paths, weekly_settings
    ).isEmpty()


def test_write_revision_history_is_idempotent(spark, odd_dir, tmp_path):
    sources = f"{odd_dir}/prices.parquet", f"{odd_dir}/price_updates.parquet"
    first = to_tuples(
        updates.write_revision_history(spark, *sources, str(tmp_path / "history"))
    )
    second = to_tuples(
        updates.write_revision_history(spark, *sources, str(tmp_path / "history"))
    )
    assert_same_rows(second, first)
