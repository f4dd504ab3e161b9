"""Read prediction tables written by this package or saved directly from an MLlib model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import read_parquet


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions, returning ``probability`` and ``raw_prediction`` as arrays if present."""
    predictions = read_parquet(spark, path, "predictions")
    array_columns = {
        name: vector_to_array(name)
        for name, dtype in predictions.dtypes
        if dtype == "vector"
    }
    return predictions.withColumns(array_columns).withColumnRenamed(
        "rawPrediction", "raw_prediction"
    )
