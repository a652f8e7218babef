"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with input scaling, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row of features."""
        inputs = _robust_scale(features, self.centre, self.spread)
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> MLPClassifier:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    Unless both classes are present, the model ignores its input and predicts the smoothed positive
    rate, which is 0.5 for an empty training set.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    num_positives = labels.sum()
    params = [
        rng.normal(0, np.sqrt(1 / num_features), (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.log([(num_positives + 1) / (len(labels) - num_positives + 1)]),
    ]
    if num_positives in (0, len(labels)):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *params)
    q1, median, q3 = np.quantile(features.astype(float), [0.25, 0.5, 0.75], axis=0)
    iqr = q3 - q1 + 1e-3
    is_held_out = np.arange(len(labels)) % 5 == 4
    train_features = _robust_scale(features[~is_held_out], median, iqr)
    _train_with_adam(params, train_features, labels[~is_held_out], steps, rng)
    model = MLPClassifier(median, iqr, *params)
    temperature = fit_temperature(
        model.logits(features[is_held_out]), labels[is_held_out]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss, or 1 for empty input.

    Uses Platt's label smoothing, since a small separable sample would otherwise drive the
    temperature towards 0.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    soft_labels = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - soft_labels * logits / temperature
        ).sum()

    return float(min(np.geomspace(1 / 20, 20, 241), key=log_loss))


def _robust_scale(
    features: np.ndarray, median: np.ndarray, iqr: np.ndarray
) -> np.ndarray:
    """Scale by the median and interquartile range, soft-clipping to limit outlier influence."""
    return 4 * np.tanh((features - median) / iqr / 4)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train_with_adam(
    params: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 128,
) -> None:
    """Minimise the regularised log loss in place with Adam, decaying the learning rate to 0.

    Each input's weights get a group lasso penalty (the unsquared L2 norm). This suppresses features
    that only help to memorise a few rows, and the effect is stronger on smaller training sets.
    """
    hidden_weights, hidden_bias, output_weights, output_bias = params
    penalty = 0.03 / np.sqrt(len(labels))
    first_moments, second_moments = (
        [np.zeros_like(x) for x in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=batch_size)
        hidden = np.maximum(features[indices] @ hidden_weights + hidden_bias, 0)
        logit_grad = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[indices]
        ) / batch_size
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True) + 1e-6
        gradients = (
            features[indices].T @ hidden_grad + penalty * hidden_weights / norms,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden + penalty * output_weights,
            logit_grad.sum(),
        )
        learning_rate = (
            0.005 * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
