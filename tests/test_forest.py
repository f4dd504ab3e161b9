"""Compare the block-based random forest with MLlib's implementation, node by node."""

from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit

from tests.support import day
from tickloom.models import classifiers, forest_blocks
from tickloom.models.forest import BlockForestClassifier
from tickloom.models.pruning import SavedForest
from tickloom.settings import ForestSettings
from tickloom.sources.scratch import cached

INPUT_COLUMNS = ["smooth", "skewed", "tied", "sparse", "constant", "zero"]


def _make_training_df(spark, num_rows: int):
    rng = np.random.default_rng(num_rows)
    smooth = rng.normal(size=num_rows)
    tied = rng.integers(-2, 3, num_rows).astype(float)
    sparse = rng.normal(size=num_rows) * (rng.random(num_rows) < 0.3)
    label = (smooth + tied * sparse + rng.normal(size=num_rows) > 0).astype(float)
    columns = (
        smooth,
        rng.lognormal(size=num_rows),
        tied,
        sparse,
        np.ones(num_rows),
        np.zeros(num_rows),
        label,
    )
    df = spark.createDataFrame(pa.table(list(columns), names=[*INPUT_COLUMNS, "label"]))
    return df.repartition(5, "smooth").sortWithinPartitions("skewed")


def _nodes(spark, forest) -> dict:
    """Return saved node data by (tree ID, node ID), ignoring impurity as label counts determine it."""
    node_columns = SavedForest(spark, forest).nodes.to_pydict()
    nodes = zip(node_columns["treeID"], node_columns["nodeData"])
    return {(tree_id, node["id"]): node | {"impurity": None} for tree_id, node in nodes}


@pytest.mark.parametrize(
    ("rows", "trees", "depth", "seed", "megabytes"),
    [
        (30_000, 80, 6, 42, 256),
        (12_000, 3, 5, -7, 256),
        (600, 1, 4, 2**40, 256),
        (600, 2, 2, 1, 0),
        (600, 6, 0, 1, 256),
        (3, 40, 3, 42, 256),
    ],
)
def test_block_forest_nodes_match_mllib(
    spark, monkeypatch, rows, trees, depth, seed, megabytes
):
    monkeypatch.setattr(forest_blocks, "BLOCK_ROWS", 1_000)
    with cached(_make_training_df(spark, rows)) as train_df:
        actual = (
            BlockForestClassifier(trees, depth, seed)
            .setMaxMemoryInMB(megabytes)
            .fit(train_df)
        )
        assembled_df = VectorAssembler(
            inputCols=INPUT_COLUMNS, outputCol="features"
        ).transform(train_df)
        binary_label_df = assembled_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        mllib_classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed
        )
        expected = mllib_classifier.setMaxMemoryInMB(megabytes).fit(binary_label_df)
    assert _nodes(spark, actual) == _nodes(spark, expected)
    assert actual.featureImportances == expected.featureImportances


def test_training_rows_bypass_row_wise_mllib_fit(spark, monkeypatch):
    original_fit = RandomForestClassifier._fit
    fit_row_counts = []

    def spy_fit(estimator, dataset):
        fit_row_counts.append(dataset.count())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    key_columns = {"ticker": col("smooth").cast("string"), "date": lit(day(0))}
    train_df = _make_training_df(spark, 5_000).withColumns(key_columns)
    (model,) = classifiers.fit_random_forests(
        train_df, INPUT_COLUMNS, [ForestSettings(10, 2)]
    )
    nodes = _nodes(spark, model.stages[-1])
    assert [nodes[tree_id, 0]["rawCount"] for tree_id in range(10)] == pytest.approx(
        [5_000] * 10, 0.05
    )
    assert fit_row_counts == [1]


@pytest.mark.parametrize("tree_counts", [[5], [5, 9]])
def test_only_binned_blocks_stay_cached_during_training(
    spark, monkeypatch, tree_counts
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    cache_snapshots = []
    original_grow = BlockForestClassifier._grow
    barrier = Barrier(
        len(tree_counts),
        lambda: cache_snapshots.append(get_cached_rdd_ids() - initial_ids),
        120,
    )

    def spy_grow(estimator, blocks, bins):
        barrier.wait()
        assert blocks.storageLevel.useMemory
        trees = original_grow(estimator, blocks, bins)
        barrier.wait()
        return trees

    monkeypatch.setattr(BlockForestClassifier, "_grow", spy_grow)
    key_columns = {"ticker": col("smooth").cast("string"), "date": lit(day(0))}
    forest_settings = [ForestSettings(num_trees, 1) for num_trees in tree_counts]
    classifiers.fit_random_forests(
        _make_training_df(spark, 500).withColumns(key_columns),
        INPUT_COLUMNS,
        forest_settings,
    )
    assert list(map(len, cache_snapshots)) == [len(tree_counts)] * 2


def test_non_binary_labels_are_rejected(spark):
    train_df = _make_training_df(spark, 50).withColumn("label", 2 * col("label"))
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        BlockForestClassifier(2, 1, 0).fit(train_df)
