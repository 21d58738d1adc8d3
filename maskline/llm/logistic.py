"""Logistic regression for calibrating a few features into probabilities, fitted on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 200


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit with Newton's method and return the weights (intercept last) and the final L2-regularized log loss.

    The sample may have any class balance: the intercept is corrected for a population whose positive rate is
    `prior`. Unless the sample contains both classes, the model always predicts `prior`.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    positive_rate = 0.5

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ candidate)).sum()
            + penalty * candidate @ candidate / 2
        )

    if 0 < labels.sum() < len(labels):
        positive_rate = labels.mean()
        for _ in range(_MAX_ITERATIONS):
            predictions = probability(design @ weights)
            gradient = design.T @ (predictions - labels) + penalty * weights
            hessian = (
                design.T * predictions * (1 - predictions)
            ) @ design + penalty * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-8:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        else:
            raise ArithmeticError("The logistic regression did not converge.")
    final_loss = loss(weights)
    weights[-1] += np.log(prior / (1 - prior)) - np.log(
        positive_rate / (1 - positive_rate)
    )
    return weights, final_loss


def predict_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]
