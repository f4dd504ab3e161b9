"""Hyperparameter tuning, feature selection and model validation without look-ahead bias."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    sort_array,
    trunc,
)

from tickloom.concurrency import run_concurrently
from tickloom.functions.classification import (
    logistic,
    squared_error,
    positive_class_value,
)
from tickloom.models.classifiers import (
    fit_random_forests,
    predict_from_log_odds,
    filter_training_rows,
    with_predictions,
)
from tickloom.models.joint_fit import Candidate, fit_jointly
from tickloom.operators.splits import TimeSplit, split_by_fraction
from tickloom.settings import Settings
from tickloom.sources.tables import create_literal_df

_TRIAL_RESULT_SCHEMA = (
    "fit_rows bigint, validation_rows bigint, brier_score double, is_best boolean"
)


def compute_logistic_coefficients(
    train: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the converged model's intercept and weights per training standard deviation."""
    (fit,) = fit_jointly(train, [Candidate(settings.inputs, settings.logistic)])
    terms = [
        ("intercept", None, fit.intercept),
        *zip(fit.inputs, fit.deviations, fit.weights),
    ]
    report = [
        (term, stddev, None if fit.objective is None else weight, fit.objective)
        for term, stddev, weight in terms
    ]
    schema = "term string, train_sd double, weight double, objective double"
    return create_literal_df(train.sparkSession, report, schema)


def forward_selection(
    train: DataFrame, steps: int = 3, settings: Settings = Settings()
) -> DataFrame:
    """Greedily add the feature that most reduces the regularised logistic loss at each step."""
    selected: tuple[str, ...] = ()
    report = []
    for step in range(1, min(steps, len(settings.inputs)) + 1):
        feature_sets = [
            (*selected, name) for name in settings.inputs if name not in selected
        ]
        fits = fit_jointly(
            train, [Candidate(names, settings.logistic) for names in feature_sets]
        )
        if any(fit.objective is None for fit in fits):
            break
        best_fit = min(fits, key=lambda fit: fit.objective)
        selected = best_fit.inputs
        report.append((step, selected[-1], best_fit.rows, best_fit.objective))
    schema = "step int, feature string, train_rows bigint, objective double"
    return create_literal_df(train.sparkSession, report, schema)


def _validation_split(train: DataFrame, settings: Settings) -> TimeSplit:
    return split_by_fraction(
        filter_training_rows(train, settings.inputs), settings.split.train_fraction
    )


def tune_logistic_regression(
    train: DataFrame,
    reg_params: Sequence[float] = (0.001, 0.01, 0.1),
    elastic_nets: Sequence[float] = (0.0, 0.5),
    settings: Settings = Settings(),
) -> DataFrame:
    """Grid-search regularisation parameters by Brier score on the latest training dates.

    Ties are broken in favour of stronger regularisation.
    """
    split = _validation_split(train, settings)
    grid = list(product(reg_params, elastic_nets))
    configs = [
        replace(settings.logistic, reg_param=reg, elastic_net=l1_ratio)
        for reg, l1_ratio in grid
    ]
    fits = fit_jointly(
        split.train, [Candidate(settings.inputs, config) for config in configs]
    )
    brier_exprs = (avg(squared_error(logistic(fit.log_odds()))) for fit in fits)
    validation_rows, *scores = split.test.agg(count("*"), *brier_exprs).first()
    best_params = max(
        params for params, score in zip(grid, scores) if score == min(scores)
    )
    report = [
        (*params, fit.rows, validation_rows, score, params == best_params)
        for params, fit, score in zip(grid, fits, scores)
    ]
    schema = f"reg_param double, elastic_net double, {_TRIAL_RESULT_SCHEMA}"
    return create_literal_df(train.sparkSession, report, schema)


def tune_random_forest(
    train: DataFrame,
    tree_counts: Sequence[int] = (20, 80),
    depths: Sequence[int] = (3, 6),
    settings: Settings = Settings(),
) -> DataFrame:
    """Grid-search tree count and depth by Brier score on the latest training dates.

    Ties are broken in favour of the smaller forest.
    """
    spark = train.sparkSession
    split = _validation_split(train, settings)
    grid = list(product(tree_counts, depths))
    configs = [
        replace(settings.forest, trees=trees, max_depth=depth) for trees, depth in grid
    ]
    forests = fit_random_forests(split.train, settings.inputs, configs)

    def evaluate(forest: PipelineModel) -> Row:
        brier_score = avg(squared_error(positive_class_value("probability")))
        return with_predictions(forest, split.test).agg(count("*"), brier_score).first()

    evaluations = (partial(evaluate, forest) for forest in forests)
    fit_rows, *results = run_concurrently(spark, split.train.count, *evaluations)
    _, best_params = min((score, params) for params, (_, score) in zip(grid, results))
    report = [
        (*params, fit_rows, *row, params == best_params)
        for params, row in zip(grid, results)
    ]
    return create_literal_df(
        spark, report, f"trees int, max_depth int, {_TRIAL_RESULT_SCHEMA}"
    )


def walk_forward_predictions(
    features: DataFrame, warm_up_quarters: int = 4, settings: Settings = Settings()
) -> DataFrame:
    """Score each quarter after the warm-up with a logistic model fitted on all earlier rows.

    The result is a prediction table with each row's ``fold_start`` and its model's ``train_rows``.
    """
    rows = features.withColumn("fold_start", trunc("date", "quarter"))
    fold_starts = rows.agg(sort_array(collect_set("fold_start"))).first()[0][
        warm_up_quarters:
    ]
    candidates = [
        Candidate(settings.inputs, settings.logistic, start) for start in fold_starts
    ]
    fits = fit_jointly(features, candidates) if candidates else []
    # One row per calendar quarter, so the table is safe to broadcast at any data volume.
    models = create_literal_df(
        features.sparkSession,
        [
            (start, fit.rows, fit.intercept, fit.slopes)
            for start, fit in zip(fold_starts, fits)
        ],
        "fold_start date, train_rows bigint, intercept double, slopes array<double>",
    )
    terms = (
        col(name) * col("slopes")[index] for index, name in enumerate(settings.inputs)
    )
    folds = rows.join(broadcast(models), "fold_start")
    return predict_from_log_odds(
        folds, sum(terms, col("intercept")), "fold_start", "train_rows"
    )
