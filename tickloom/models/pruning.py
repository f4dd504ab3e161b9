"""Prune a deep forest into shallower ones without another pass over the training data.

Trees grow level by level, so with the same seed and tree count, a shallow forest is a truncated
deeper one. A saved forest stores label counts for internal nodes, enough to turn them into leaves.
"""

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from tickloom.sources.scratch import scratch_folder

NO_CHILD = -1


class SavedForest:
    """A temporary saved copy of a forest whose ``nodes`` table can be replaced."""

    def __init__(self, spark: SparkSession, forest: RandomForestClassificationModel):
        self._spark = spark
        self._path = scratch_folder(spark, "forest")
        forest.save(self._path)
        nodes_df = spark.read.parquet(f"{self._path}/data")
        self._schema = nodes_df.schema
        self.nodes = nodes_df.toArrow()

    def with_nodes(self, rows: list[dict]) -> RandomForestClassificationModel:
        """Overwrite the saved nodes with ``rows`` and return the reloaded forest."""
        table = pa.Table.from_pylist(rows, self.nodes.schema)
        nodes_df = self._spark.createDataFrame(table, self._schema)
        nodes_df.coalesce(1).write.parquet(f"{self._path}/data", mode="overwrite")
        return RandomForestClassificationModel.load(self._path)


def _prune(nodes: dict[int, dict], node: dict, remaining_depth: int) -> set[float]:
    """Prune in place, collapsing single-class subtrees as MLlib does; return the predicted classes."""
    classes = {node["prediction"]}
    if remaining_depth > 0 and node["leftChild"] != NO_CHILD:
        left = nodes[node["leftChild"]]
        right = nodes[node["rightChild"]]
        classes = _prune(nodes, left, remaining_depth - 1) | _prune(
            nodes, right, remaining_depth - 1
        )
    if len(classes) == 1:
        node.update(leftChild=NO_CHILD, rightChild=NO_CHILD)
    return classes


def prune_forest(
    spark: SparkSession, forest: RandomForestClassificationModel, max_depth: int
) -> RandomForestClassificationModel:
    """Return a copy of the forest with every tree pruned to ``max_depth``."""
    saved_forest = SavedForest(spark, forest.copy({forest.maxDepth: max_depth}))
    rows, trees = saved_forest.nodes.to_pylist(), {}
    for row in rows:
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    for nodes in trees.values():
        _prune(nodes, nodes[0], max_depth)
    return saved_forest.with_nodes(rows)
