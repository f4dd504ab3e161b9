"""Evaluation metrics for saved direction forecasts, computed across multiple runs and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from tickloom.functions import classification
from tickloom.functions.classification import (
    CONFUSION_COLUMNS,
    confusion_counts,
    has_binary_label,
    positive_class_value,
)
from tickloom.functions.numeric import finite, indicator, is_finite
from tickloom.functions.performance import cumulative_return
from tickloom.operators.ordered import SLICE, OrderedGroups
from tickloom.operators.sketches import weighted_points
from tickloom.schemas import RUN_KEY, require_columns

CALIBRATION_BUCKETS = 10

_COUNT_COLUMNS = ("ups", "downs", *CONFUSION_COLUMNS)


def _filter_evaluable_rows(predictions: DataFrame, score: Column) -> DataFrame:
    """Keep rows with a binary label and a finite prediction, and add a ``score`` column."""
    return predictions.where(has_binary_label() & is_finite("prediction")).withColumn(
        "score", score
    )


def _classification_counts() -> list[Column]:
    positives, negatives = (count_if(col("label") == label) for label in (1, 0))
    return [
        positives.alias("ups"),
        negatives.alias("downs"),
        *confusion_counts(col("prediction")),
    ]


def _classification_metrics() -> list[Column]:
    """Derive the row count, accuracy and weighted F1 from ``_classification_counts``.

    A non-binary prediction such as 0.7 is not in the confusion matrix and counts as incorrect.
    """
    row_count = col("ups") + col("downs")
    return [
        row_count.alias("test_rows"),
        try_divide(col("tp") + col("tn"), row_count).alias("accuracy"),
        classification.weighted_f1(col("ups"), col("downs")).alias("f1"),
    ]


def _label_counts(score_col: str) -> dict[str, Column]:
    label = when(isnotnull(score_col), col("label"))
    return {"positives": count_if(label == 1), "negatives": count_if(label == 0)}


def _concordant_pairs() -> Column:
    """Count pairs in which a positive scores higher than a negative, with ties counting as half.

    Expects label counts accumulated in ascending score order.
    """
    return F.sum(col("positives") * (col("negatives_before") + col("negatives") / 2))


def _area_under_roc(concordant_pairs: Column) -> Column:
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(concordant_pairs, total_pairs).alias("area_under_roc")


def _aggregate_metrics(df: DataFrame, keys: Sequence[str], **sums: Column) -> DataFrame:
    """Aggregate classification counts, additional ``sums`` and exact ROC AUC per key.

    Oversized groups are sliced by score. Concordant pairs within a slice are counted directly,
    and pairs across slices are derived from the slice totals.
    """
    groups = OrderedGroups.measure(df.where(isnotnull("score")), keys, ["score"])
    extra_aggs = (total.alias(name) for name, total in sums.items())
    scores = groups.tally_per_slice(
        df, *_classification_counts(), *extra_aggs, **_label_counts("score")
    )
    totals = [F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *sums)]
    label_totals = {name: F.sum(name) for name in ("positives", "negatives")}
    pairs_within = _concordant_pairs().alias("inside")
    slices = OrderedGroups(keys, [SLICE]).tally(
        scores, pairs_within, *totals, **label_totals
    )
    pairs_across = col("positives").cast("double") * col("negatives_before")
    return slices.groupBy(*keys).agg(
        _area_under_roc(F.sum(col("inside") + pairs_across)), *totals
    )


def evaluate_predictions(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute ``test_rows``, ``accuracy``, class-weighted ``f1`` and ``area_under_roc`` per key.

    Only rows with a binary label and a finite prediction are evaluated. ROC AUC is exact and uses
    the subset with a finite score.
    """
    require_columns(predictions, ("label", "prediction"), "predictions")
    has_scores = "raw_prediction" in predictions.columns
    score = (
        finite(positive_class_value("raw_prediction"))
        if has_scores
        else lit(None).cast("double")
    )
    metrics = _aggregate_metrics(_filter_evaluable_rows(predictions, score), keys)
    return metrics.select(*keys, *_classification_metrics(), "area_under_roc")


def compute_forecast_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``evaluate_predictions`` metrics plus ``brier_score`` per key."""
    squared_error = classification.squared_error(positive_class_value("probability"))
    df = _filter_evaluable_rows(predictions, positive_class_value("raw_prediction"))
    metrics = _aggregate_metrics(
        df, keys, errors=F.sum(squared_error), forecasts=count(squared_error)
    )
    brier_score = try_divide("errors", "forecasts").alias("brier_score")
    return metrics.select(
        *keys, *_classification_metrics(), "area_under_roc", brier_score
    )


def ticker_outcomes(
    tickers: DataFrame, raw_bars: DataFrame, train: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Summarise bar coverage, train and test row counts, and test performance per ticker."""
    ticker_dates = raw_bars.select("ticker", "date").distinct()
    coverage = ticker_dates.groupBy("ticker").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    train_counts = train.groupBy("ticker").agg(count("*").alias("train_rows"))
    buy_hold_return = when(
        count("future_return") > 0, cumulative_return(col("future_return"))
    )
    test_metrics = predictions.groupBy("ticker").agg(
        count("*").alias("test_rows"),
        avg(classification.squared_error(positive_class_value("probability"))).alias(
            "brier_score"
        ),
        buy_hold_return.alias("buy_hold_cumulative"),
    )
    for stats in (coverage, train_counts, test_metrics):
        tickers = tickers.join(stats, "ticker", "left")
    return tickers.fillna(0, ["bars", "train_rows", "test_rows"])


def binned_area_under_roc(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY, bins: int = 1000
) -> DataFrame:
    """Compute class counts and approximate ROC AUC per key, using rows with a finite score.

    Scores are binned by quantile separately for each class. This bounds the error at
    ``1.5 / bins`` regardless of score range, ties or class imbalance.
    """
    df = predictions.withColumn("score", positive_class_value("raw_prediction")).where(
        is_finite("score")
    )
    labels = {"positives": 1, "negatives": 0}
    scores = {name: when(col("label") == labels[name], col("score")) for name in labels}
    points = weighted_points(df, keys, scores, bins)
    weights = {
        name: F.sum(when(col("name") == name, col("weight")).otherwise(0))
        for name in labels
    }
    cumulative_weights = OrderedGroups.measure(points, keys, ["value"]).tally(
        points, **weights
    )
    totals = ((F.sum(name) / bins).cast("bigint").alias(name) for name in labels)
    return cumulative_weights.groupBy(*keys).agg(
        *totals, _area_under_roc(_concordant_pairs())
    )


def roc_curve(predictions: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Return one ROC point per key and distinct probability threshold.

    Probabilities at or above the threshold count as positive (long) predictions.
    """
    df = predictions.withColumn("threshold", positive_class_value("probability"))
    df = df.where(has_binary_label() & is_finite("threshold"))
    groups = OrderedGroups.measure(df, keys, ["threshold"])
    true_positives = col("positives_total") - col("positives_before")
    false_positives = col("negatives_total") - col("negatives_before")
    return groups.tally(df, **_label_counts("threshold")).select(
        *keys,
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "positives_total").alias("true_positive_rate"),
        try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        try_divide(true_positives, true_positives + false_positives).alias("precision"),
    )


def calibration_table(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compare predicted probability with observed positive rate per key and equal-width bucket."""
    probability = positive_class_value("probability")
    bucket = least(
        floor(probability * CALIBRATION_BUCKETS), lit(CALIBRATION_BUCKETS - 1)
    )
    return (
        predictions.where(has_binary_label() & probability.between(0, 1))
        .groupBy(*keys, bucket.cast("int").alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            avg(probability).alias("mean_probability"),
            avg("label").alias("up_share"),
            avg(classification.squared_error(probability)).alias("brier_score"),
        )
    )


def model_agreement(tradable: DataFrame) -> DataFrame:
    """Compute agreement and McNemar's statistic per run and model pair, over their shared rows.

    To avoid a self-join, each ticker and date is reduced to an array of model outcomes. Identical
    arrays are counted, and models are compared once per distinct array.
    """
    is_long = col("prediction") == 1
    outcome = struct(
        "model",
        is_long.alias("is_long"),
        (is_long == (col("label") == 1)).alias("is_right"),
    )
    pattern_counts = (
        tradable.where(has_binary_label())
        .groupBy("run_id", "ticker", "date")
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .where(size("verdicts") > 1)
        .groupBy("run_id", "verdicts")
        .agg(count("*").alias("cases"))
    )
    remaining_models = F.slice("verdicts", col("index") + 2, size("verdicts"))
    model_pairs = pattern_counts.select(
        "*", posexplode("verdicts").alias("index", "a")
    ).withColumn("b", explode(remaining_models))

    def count_cases(condition: Column) -> Column:
        return F.sum(when(condition, col("cases")).otherwise(0))

    only_a = count_cases(col("a.is_right") & ~col("b.is_right"))
    only_b = count_cases(col("b.is_right") & ~col("a.is_right"))
    return model_pairs.groupBy(
        "run_id", col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("cases").alias("shared_rows"),
        (count_cases(col("a.is_long") == col("b.is_long")) / F.sum("cases")).alias(
            "agreement"
        ),
        only_a.alias("only_a_right"),
        only_b.alias("only_b_right"),
        try_divide(F.pow(only_a - only_b, 2), only_a + only_b).alias("mcnemar"),
    )


def compute_monthly_metrics(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute confusion counts, accuracy and F1 per key and month, for batch or streaming input."""
    df = predictions.where(
        isnotnull("date") & has_binary_label() & is_finite("prediction")
    )
    counts = df.groupBy(*keys, trunc("date", "month").alias("month_start")).agg(
        *confusion_counts(indicator(col("prediction") >= 1))
    )
    return counts.withColumns(
        {"accuracy": classification.accuracy(), "f1": classification.positive_f1()}
    )
