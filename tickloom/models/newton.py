"""Newton solver for regularised logistic regression. The first weight is an unpenalised intercept."""

import numpy as np

from tickloom.numpy_tasks import register_pickle_by_value, sigmoid

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-4
_MAX_LASSO_SWEEPS = 20_000


def compute_loss_terms(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian as one vector, additive across batches."""
    log_odds = design_matrix @ weights
    probabilities = sigmoid(log_odds)
    loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
    hessian = (design_matrix.T * (probabilities * (1 - probabilities))) @ design_matrix
    return np.concatenate(
        [[loss], design_matrix.T @ (probabilities - labels), hessian.ravel()]
    )


def build_design_matrix(
    values: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Standardise the values and prepend an intercept column. Constant features become 0."""
    scaled = (values - means) / np.where(stddevs > 0, stddevs, np.inf)
    return np.column_stack([np.ones(len(values)), scaled])


class NewtonSearch:
    """Newton solver. Call ``advance`` with the mean loss terms at ``trial`` until ``done``."""

    def __init__(
        self, features: int, positive_rate: float, reg_param: float, elastic_net: float
    ):
        is_penalised = np.arange(features + 1) > 0
        self.lasso = reg_param * elastic_net * is_penalised
        self.ridge = reg_param * (1 - elastic_net) * is_penalised
        self.weights = self.trial = np.where(
            is_penalised, 0.0, np.log(positive_rate / (1 - positive_rate))
        )
        self.objective = np.inf
        self.done = False

    def advance(self, loss_terms: np.ndarray) -> None:
        """Accept the trial weights and propose the next, or halve the step if the objective rose."""
        num_weights = len(self.trial)
        loss = loss_terms[0]
        gradient = loss_terms[1 : num_weights + 1]
        hessian = loss_terms[num_weights + 1 :].reshape(num_weights, num_weights)
        objective = loss + self._penalty(self.trial)
        if objective > self.objective + 1e-14:
            self.trial = (self.weights + self.trial) / 2
            return
        self.weights, self.objective = self.trial, objective
        self.trial = self._quadratic_minimum(gradient, hessian)
        step = self.trial - self.weights
        if np.abs(step).max() < _STEP_TOLERANCE:
            loss += gradient @ step + step @ hessian @ step / 2
            self.weights, self.objective = self.trial, loss + self._penalty(self.trial)
            self.done = True

    def _penalty(self, weights: np.ndarray) -> float:
        return self.lasso @ np.abs(weights) + self.ridge @ weights**2 / 2

    def _quadratic_minimum(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        penalised_hessian = hessian + np.diag(self.ridge)
        rhs = hessian @ self.weights - gradient
        if not self.lasso.any():
            return np.linalg.lstsq(penalised_hessian, rhs)[0] * (hessian.diagonal() > 0)
        weights = self.weights.copy()
        for _ in range(_MAX_LASSO_SWEEPS):
            previous_weights = weights.copy()
            for index in np.flatnonzero(hessian.diagonal()):
                diagonal = penalised_hessian[index, index]
                partial_residual = (
                    rhs[index]
                    - penalised_hessian[index] @ weights
                    + diagonal * weights[index]
                )
                weights[index] = (
                    np.sign(partial_residual)
                    * max(abs(partial_residual) - self.lasso[index], 0)
                    / diagonal
                )
            if np.abs(weights - previous_weights).max() < 1e-10:
                break
        return weights


register_pickle_by_value(__name__)
