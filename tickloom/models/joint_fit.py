"""Fit many logistic regression models in a few shared passes over the data.

Validation folds, tuning grids and feature searches need dozens of closely related models, and
MLlib would scan the data about twenty times for each. With so few features a full Newton step is
cheap, so each pass aggregates the gradient and Hessian of every model at once, and all converge
in about four passes. Tasks hold one Arrow batch at a time and return only those sums.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, var_pop, when

from tickloom.models.classifiers import filter_training_rows
from tickloom.models.newton import NewtonSearch, build_design_matrix, compute_loss_terms
from tickloom.numpy_tasks import as_matrix, sum_over_partitions
from tickloom.settings import LogisticSettings


@dataclass(frozen=True)
class Candidate:
    """A model specification: features, settings and an optional exclusive training cutoff date."""

    inputs: tuple[str, ...]
    settings: LogisticSettings = LogisticSettings()
    before: date | None = None


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model whose ``weights`` apply to uncentred features divided by ``deviations``.

    Single-class training data gives an infinite intercept, zero weights and no ``objective``.
    """

    inputs: tuple[str, ...]
    rows: int
    deviations: list[float]
    intercept: float
    weights: list[float]
    objective: float | None

    @property
    def slopes(self) -> list[float]:
        """The coefficients for the unscaled features."""
        return [
            w / scale if scale else 0.0
            for w, scale in zip(self.weights, self.deviations)
        ]

    def log_odds(self) -> Column:
        terms = (col(name) * slope for name, slope in zip(self.inputs, self.slopes))
        return sum(terms, lit(self.intercept))


@dataclass
class _FitState:
    """Training state for a candidate, which uses ``columns`` of all segments through ``segment``."""

    candidate: Candidate
    segment: int
    columns: list[int]
    rows: int
    up_share: float
    means: np.ndarray
    deviations: np.ndarray
    search: NewtonSearch | None

    def result(self) -> LogisticFit:
        weights = np.zeros(len(self.columns))
        objective = None
        intercept = math.inf if self.up_share else -math.inf
        if self.search:
            weights = self.search.weights[1:]
            objective = float(self.search.objective)
            origin = build_design_matrix(
                np.zeros((1, len(weights))), self.means, self.deviations
            )
            intercept = float(origin[0] @ self.search.weights)
        return LogisticFit(
            inputs=self.candidate.inputs,
            rows=self.rows,
            deviations=self.deviations.tolist(),
            intercept=intercept,
            weights=weights.tolist(),
            objective=objective,
        )


def fit_jointly(df: DataFrame, candidates: Sequence[Candidate]) -> list[LogisticFit]:
    """Fit every candidate to convergence. ``df`` is scanned several times, so persist it first."""
    feature_cols = list(
        dict.fromkeys(name for candidate in candidates for name in candidate.inputs)
    )
    cutoffs = sorted({candidate.before for candidate in candidates} - {None})
    # The cutoffs split the dates into segments; each candidate trains on those before its cutoff.
    segment_cases = (
        when(col("date") < cutoff, index) for index, cutoff in enumerate(cutoffs)
    )
    segment = coalesce(*segment_cases, lit(len(cutoffs))).alias("segment")
    train_df = filter_training_rows(df, feature_cols).select(
        *feature_cols, "label", segment
    )

    moments = _compute_segment_moments(train_df)
    states = [
        _init_fit_state(
            candidate, [*cutoffs, None].index(candidate.before), feature_cols, moments
        )
        for candidate in candidates
    ]
    iteration = 0
    while active_states := [
        state
        for state in states
        if state.search
        and not state.search.done
        and iteration < state.candidate.settings.max_iterations
    ]:
        for state, loss_terms in zip(
            active_states, _aggregate_loss_terms(train_df, active_states)
        ):
            state.search.advance(loss_terms / state.rows)
        iteration += 1
    return [state.result() for state in states]


def _compute_segment_moments(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Return count, mean, variance, min and max rows per segment, with a column per feature and label."""
    value_cols = train_df.drop("segment").columns
    agg_funcs = (count, avg, var_pop, F.min, F.max)
    summary_df = train_df.groupBy("segment").agg(
        *(array(*map(func, value_cols)) for func in agg_funcs)
    )
    return {
        segment: np.array(values, float) for segment, *values in summary_df.collect()
    }


def _init_fit_state(
    candidate: Candidate,
    segment: int,
    feature_cols: list[str],
    moments: dict[int, np.ndarray],
) -> _FitState:
    train_moments = [values for index, values in moments.items() if index <= segment]
    if not train_moments:
        raise ValueError("There are no rows to train on")
    counts, segment_means, variances, minima, maxima = np.stack(train_moments, axis=1)
    num_rows = int(counts[:, 0].sum())
    means = np.sum(counts * segment_means, axis=0) / num_rows
    sum_of_squares = np.sum(counts * (variances + (segment_means - means) ** 2), axis=0)
    has_variance = maxima.max(axis=0) > minima.min(axis=0)
    stddevs = np.sqrt(sum_of_squares / max(num_rows - 1, 1)) * has_variance

    feature_indices = [feature_cols.index(name) for name in candidate.inputs]
    penalty_params = candidate.settings.reg_param, candidate.settings.elastic_net
    solver = (
        NewtonSearch(len(feature_indices), means[-1], *penalty_params)
        if has_variance[-1]
        else None
    )
    return _FitState(
        candidate,
        segment,
        feature_indices,
        num_rows,
        means[-1],
        means[feature_indices],
        stddevs[feature_indices],
        solver,
    )


def _aggregate_loss_terms(
    train_df: DataFrame, states: Sequence[_FitState]
) -> list[np.ndarray]:
    """Sum ``compute_loss_terms`` for every model's trial weights in a single pass over the data."""
    trials = [
        (s.segment, s.columns, s.means, s.deviations, s.search.trial) for s in states
    ]
    end_offsets = np.cumsum(
        [1 + len(weights) + len(weights) ** 2 for *_, weights in trials]
    )

    def aggregate_partition(batches) -> np.ndarray:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            matrix = as_matrix(batch)
            loss_terms = []
            for segment, feature_indices, means, stddevs, weights in trials:
                train_rows = matrix[matrix[:, -1] <= segment]
                design_matrix = build_design_matrix(
                    train_rows[:, feature_indices], means, stddevs
                )
                loss_terms.append(
                    compute_loss_terms(design_matrix, train_rows[:, -2], weights)
                )
            totals += np.concatenate(loss_terms)
        return totals

    return np.split(
        sum_over_partitions(train_df, aggregate_partition), end_offsets[:-1]
    )
