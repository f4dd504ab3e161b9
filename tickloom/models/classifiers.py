"""Fit, score, save and load the price direction classifiers as MLlib pipelines.

A saved pipeline includes its feature order and scaling, so scoring requires no settings.
"""

import math
import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, trunc, when

from tickloom.concurrency import run_concurrently
from tickloom.functions.classification import logistic, positive_class_value
from tickloom.functions.numeric import is_finite
from tickloom.models.forest import BlockForestClassifier
from tickloom.models.pruning import prune_forest
from tickloom.schemas import require_columns
from tickloom.settings import (
    BASELINE,
    LOGISTIC_REGRESSION,
    ForestSettings,
    LogisticSettings,
    Settings,
    check_model_inputs,
    check_model_name,
)
from tickloom.sources.filesystem import require_path
from tickloom.sources.scratch import cached
from tickloom.sources.tables import create_literal_df

PREDICTION_COLUMNS = (
    "date",
    "ticker",
    "close",
    "future_return",
    "label",
    "prediction",
    "baseline_prediction",
)

# Market direction is nearly random, so the coefficients are tiny. Scoring outliers accurately
# requires more precise coefficients than MLlib's default tolerance provides.
_RIDGE_TOLERANCE = 1e-7

_SHARDS_FOR_A_MILLION_ROWS = 8


def has_finite_inputs(feature_cols: Sequence[str]) -> Column:
    """Return a boolean column that is true when all of a row's features are finite."""
    return coalesce(reduce(operator.and_, map(is_finite, feature_cols)), lit(False))


def filter_training_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return labelled rows with finite features. Raise if a feature has look-ahead bias."""
    check_model_inputs(feature_cols)
    require_columns(df, (*feature_cols, "label"), "features")
    return df.where(has_finite_inputs(feature_cols) & isnotnull("label"))


def compute_shard_count(num_rows: int) -> int:
    """Derive the partition count from the row count only, so fits are reproducible on any cluster.

    Each shard returns statistics proportional to the model size, so the count grows sublinearly.
    """
    if num_rows == 0:
        raise ValueError("There are no rows to train on")
    return _SHARDS_FOR_A_MILLION_ROWS * math.ceil((num_rows / 1e6) ** (2 / 3))


def _build_assembler(feature_cols: Sequence[str], output_col: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol=output_col, handleInvalid="keep"
    )


def fit_logistic_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    settings: LogisticSettings = LogisticSettings(),
) -> PipelineModel:
    """Scale the features to unit standard deviation and fit a regularised logistic regression.

    Training rows are scaled with column expressions, which matches the output of the pipeline's
    first two stages without assembling each row into a vector twice.
    """
    classifier = LogisticRegression(
        family="binomial",
        maxIter=settings.max_iterations,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
    )
    if not settings.elastic_net:
        classifier.setTol(_RIDGE_TOLERANCE)
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=False)
    valid_df = filter_training_rows(train_df, feature_cols)
    double_cols = [col(name).cast("double") for name in feature_cols]
    scaler_model = scaler.fit(
        valid_df.select(array_to_vector(array(double_cols)).alias("unscaled"))
    )
    scale_factors = [
        1 / stddev if stddev else 0.0 for stddev in scaler_model.std.toArray().tolist()
    ]
    scaled_features = array_to_vector(
        array(*map(operator.mul, double_cols, scale_factors))
    )
    classifier_model = classifier.fit(
        valid_df.select(scaled_features.alias("features"), "label")
    )
    return PipelineModel(
        [_build_assembler(feature_cols, "unscaled"), scaler_model, classifier_model]
    )


def fit_random_forests(
    train_df: DataFrame, feature_cols: Sequence[str], configs: Sequence[ForestSettings]
) -> list[PipelineModel]:
    """Fit seeded random forests that are independent of the input's partitioning and row order.

    Sampling is per partition, so rows are first repartitioned and sorted deterministically. This
    also speeds up training, as a ticker's consecutive days follow similar paths through a tree.
    When configs differ only in depth, the deepest forest is fitted and pruned to get the others.
    """
    spark = train_df.sparkSession
    valid_df = filter_training_rows(train_df, feature_cols)
    partitioned_df = valid_df.repartition(
        compute_shard_count(valid_df.count()), "ticker", trunc("date", "quarter")
    )
    assembler = _build_assembler(feature_cols, "features")
    double_cols = (col(name).cast("double") for name in (*feature_cols, "label"))
    examples_df = partitioned_df.sortWithinPartitions("ticker", "date").select(
        *(column.alias(f"column_{index}") for index, column in enumerate(double_cols))
    )
    configs_by_depth = sorted(configs, key=lambda config: config.max_depth)
    deepest_configs = {
        (config.trees, config.seed): config for config in configs_by_depth
    }
    cache_consumers = set(deepest_configs.values())

    def release_cache(config: ForestSettings) -> None:
        cache_consumers.remove(config)
        if not cache_consumers:
            examples_df.unpersist()

    def fit_forest(config: ForestSettings) -> RandomForestClassificationModel:
        release_input = partial(release_cache, config)
        return BlockForestClassifier(
            config.trees, config.max_depth, config.seed, release_input
        ).fit(examples_df)

    with cached(examples_df):
        fit_tasks = (partial(fit_forest, config) for config in deepest_configs.values())
        fitted_forests = dict(zip(deepest_configs, run_concurrently(spark, *fit_tasks)))

    def build_pipeline(config: ForestSettings) -> PipelineModel:
        forest = fitted_forests[config.trees, config.seed]
        if config.max_depth < forest.getMaxDepth():
            forest = prune_forest(spark, forest, config.max_depth)
        return PipelineModel([assembler, forest])

    return run_concurrently(
        spark, *(partial(build_pipeline, config) for config in configs)
    )


def fit_model(
    name: str, train_df: DataFrame, settings: Settings = Settings()
) -> PipelineModel | None:
    """Fit the named model. Return None for the baseline, which is a fixed rule."""
    check_model_name(name)
    if name == BASELINE:
        return None
    if name == LOGISTIC_REGRESSION:
        return fit_logistic_regression(train_df, settings.inputs, settings.logistic)
    return fit_random_forests(train_df, settings.inputs, [settings.forest])[0]


def model_inputs(model: PipelineModel) -> list[str]:
    """Return a fitted model's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def with_predictions(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction``, plus ``probability`` and ``raw_prediction`` as ``[down, up]`` arrays.

    All three are null for rows with a missing feature. The baseline's score arrays are always null.
    """
    if model is None:
        null_scores = lit(None).cast("array<double>")
        return df.withColumns(
            {
                "probability": null_scores,
                "raw_prediction": null_scores,
                "prediction": col("baseline_prediction"),
            }
        )
    is_scorable = has_finite_inputs(model_inputs(model))
    scored_df = model.transform(df).select(
        *df.columns,
        when(is_scorable, vector_to_array("probability")).alias("probability"),
        when(is_scorable, vector_to_array("rawPrediction")).alias("raw_prediction"),
    )
    return scored_df.withColumn(
        "prediction", (positive_class_value("probability") > 0.5).cast("double")
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Build the predictions table that is saved for evaluation and backtesting."""
    return with_predictions(model, df).select(
        *PREDICTION_COLUMNS, "probability", "raw_prediction"
    )


def predict_from_log_odds(
    df: DataFrame, log_odds: Column, *extra_cols: str
) -> DataFrame:
    """Build the predictions table from an expression for the positive-class (up) log-odds."""
    score = col("log_odds")
    probability = logistic(score)
    return (
        df.withColumn("log_odds", log_odds)
        .withColumn("prediction", (probability > 0.5).cast("double"))
        .select(
            *PREDICTION_COLUMNS,
            array(1 - probability, probability).alias("probability"),
            array(-score, score).alias("raw_prediction"),
            *extra_cols,
        )
    )


def with_scalar_scores(predictions_df: DataFrame) -> DataFrame:
    """Replace the two score arrays with their positive-class (up) values."""
    scalar_cols = {
        "probability_up": positive_class_value("probability"),
        "raw_score": positive_class_value("raw_prediction"),
    }
    return predictions_df.withColumns(scalar_cols).drop("probability", "raw_prediction")


def union_model_predictions(predictions_by_model: dict[str, DataFrame]) -> DataFrame:
    """Union the predictions of several models, adding a ``model`` column to identify each."""
    tagged_dfs = (
        df.withColumn("model", lit(name)) for name, df in predictions_by_model.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def feature_importance(spark: SparkSession, forest: PipelineModel) -> DataFrame:
    """Rank a forest's features by their share of the total impurity reduction."""
    importances = zip(
        model_inputs(forest), forest.stages[-1].featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
    return create_literal_df(
        spark,
        [
            (rank, name, importance)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ],
        "place int, feature string, importance double",
    )


def save_model(model: PipelineModel | None, path: str) -> None:
    """Save the model to ``path``, overwriting any existing one. No-op for the baseline."""
    if model is not None:
        model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model saved at ``path``, raising an error if it does not exist."""
    require_path(spark, path, "saved model")
    return PipelineModel.load(path)
