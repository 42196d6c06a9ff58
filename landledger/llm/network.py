"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.005
WEIGHT_PENALTY = 1e-3
CALIBRATION_HOLDOUT_DIVISOR = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 161)
FEATURE_LIMIT = 8.0


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the L2-regularised mean log loss for each parameter."""
        inputs, hidden, logits = self._forward(features)
        output_error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(output_error, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error + WEIGHT_PENALTY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + WEIGHT_PENALTY * self.output_weights,
            output_error.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.clip(
            (features - self.centre) / self.spread, -FEATURE_LIMIT, FEATURE_LIMIT
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network, holding out every fifth row to calibrate the temperature.

    With empty input, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    scaling_data = features if n_rows else np.zeros((1, n_features))
    network = Network(
        centre=scaling_data.mean(axis=0),
        spread=scaling_data.std(axis=0) + 1e-3,
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.1),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    is_holdout = np.arange(1, n_rows + 1) % CALIBRATION_HOLDOUT_DIVISOR == 0
    if n_rows:
        _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 for empty input.

    Labels are smoothed as in Platt scaling so that a few easy rows cannot produce an extreme value.
    """
    if len(labels) == 0:
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in network.parameters()]
    second_moments = [np.zeros_like(param) for param in network.parameters()]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        grads = network.gradients(features[batch_indices], labels[batch_indices])
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network.parameters(), grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
