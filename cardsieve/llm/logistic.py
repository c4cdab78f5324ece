"""The logistic function and logistic regression, for converting a few features into probabilities."""

import numpy as np

_RIDGE = 0.5
_NEWTON_STEPS = 50


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, centre: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return the coefficients and their loss.

    An L2 penalty around `centre` keeps the coefficients finite when the training data is separable or empty.
    """

    def loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).sum()
        return log_loss + _RIDGE / 2 * np.sum((coefficients - centre) ** 2)

    coefficients = centre
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + _RIDGE * (
            coefficients - centre
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(len(centre))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 4**backtracks for backtracks in range(4)), key=loss
        )
    return coefficients, loss(coefficients)
