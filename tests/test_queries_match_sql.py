"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

import importlib

import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tickloom.queries.catalog import all_queries


def _get_reference_sql(query) -> str | None:
    """Return the constant named after the query from its companion ``_sql`` module, if any."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}

SLICED = [
    "bar_revision_history",
    "best_partition_count",
    "evaluate_predictions",
    "feature_drift",
    "feature_rank_signal",
    "roc_curve",
    "stage_slowdowns",
]


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES_WITH_SQL[name]
    with connect_duckdb(data_dir) as connection:
        assert (
            assert_matches_sql(
                query(spark, data_dir), connection, _get_reference_sql(query)
            )
            > 0
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    _assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", SLICED)
def test_matches_sql_when_groups_span_multiple_tasks(spark, odd_dir, tiny_slices, name):
    _assert_query_matches_sql(spark, name, odd_dir)


def test_matches_sql_when_updated_bars_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.updates.MAX_BROADCAST_BARS", 1)
    _assert_query_matches_sql(spark, "bar_revision_history", odd_dir)


def test_matches_sql_when_tickers_exceed_broadcast_limit(
    spark, odd_dir, tiny_slices, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.bars.MAX_BROADCAST_TICKERS", 1)
    _assert_query_matches_sql(spark, "first_n_tickers", odd_dir)
