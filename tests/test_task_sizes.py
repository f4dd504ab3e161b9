"""Check that task counts scale with input size regardless of the session's partition setting."""

import uuid

import pytest

from tests.support import assert_same_rows, to_tuples
from tickloom import task_sizes
from tickloom.plans.features import build_features
from tickloom.queries import inputs
from tickloom.queries.catalog import all_queries

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def assert_spreads(spark, monkeypatch):
    """Assert that a job returns the same rows when its input needs more shuffle partitions.

    At least ``stages`` stages must run more tasks than the session's shuffle partition count.
    """
    context = spark.sparkContext
    default_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))

    def check(job, stages: int, task_bytes: int) -> None:
        expected = to_tuples(job())
        job_group = uuid.uuid4().hex
        monkeypatch.setattr(task_sizes, "TASK_BYTES", task_bytes)
        context.setLocalProperty("spark.jobGroup.id", job_group)
        assert assert_same_rows(job(), expected) > 0
        tracker = context.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_infos = map(
            tracker.getStageInfo,
            {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
        )
        assert (
            sum(
                stage.numCompletedTasks > default_partitions
                for stage in stage_infos
                if stage
            )
            >= stages
        )
        assert int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == default_partitions

    # Ensure extra tasks come only from shuffles, and stop AQE from coalescing the tiny partitions.
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield check
    context.setLocalProperty("spark.jobGroup.id", None)
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.mark.parametrize("megabytes", [500, 3_000, 300_000])
def test_bounded_tasks_limits_task_size_and_restores_conf_on_error(
    spark, monkeypatch, megabytes
):
    def get_conf_values() -> list:
        return [
            spark.conf.get(key, None)
            for key in (
                SHUFFLE_PARTITIONS_KEY,
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
            )
        ]

    monkeypatch.setattr(task_sizes, "total_bytes", lambda *_: megabytes * 2**20)
    original_conf = get_conf_values()
    with pytest.raises(OSError), task_sizes.bounded_tasks(spark, "prices.parquet"):
        partitions, *sizes = map(int, get_conf_values())
        raise OSError
    assert megabytes / partitions <= 8 and sizes == [16 * 2**20] * 2
    assert get_conf_values() == original_conf


def test_feature_materialization_scales_task_count(spark, market_dir, assert_spreads):
    assert_spreads(
        lambda: inputs.materialize_features(spark, market_dir),
        stages=2,
        task_bytes=40_000,
    )


def test_bar_deduplication_scales_task_count(
    spark, market_dir, tmp_path, assert_spreads
):
    prices_path = inputs.table_path(market_dir, "prices")
    output_path = str(tmp_path / "features")
    assert_spreads(
        lambda: build_features(spark, prices_path, output_path),
        stages=1,
        task_bytes=40_000,
    )


def test_end_to_end_backtest_scales_task_count(spark, market_dir, assert_spreads):
    query = all_queries()["trend_rule_backtest"]
    assert_spreads(lambda: query(spark, market_dir), stages=3, task_bytes=8_000)


@pytest.fixture(scope="module")
def features(spark, market_dir) -> str:
    return inputs.create_outputs_with_features(spark, market_dir).features
