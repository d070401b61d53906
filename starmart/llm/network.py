"""A two-layer neural network for binary classification, calibrated by temperature scaling.

Guo et al., "On Calibration of Modern Neural Networks" (2017): the logits are divided by a scalar
temperature, which is fitted on examples held out from training.
"""

from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_STRIDE = 5
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def parameters(self) -> tuple[np.ndarray, ...]:
        return (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each parameter's gradient of the mean cross-entropy loss with weight decay."""
        inputs = (features - self.mean) / self.scale
        hidden, logits = self._forward(inputs)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_grads + _WEIGHT_DECAY * self.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * self.output_weights,
            logit_grads.sum(keepdims=True),
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> Network:
    """Train the weights on 80% of each class and fit the temperature on the remaining 20%.

    If either class is missing, the network predicts the Laplace-smoothed positive rate for all rows.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    network = Network(
        mean=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_bias=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(len(positives) + 1) / (len(negatives) + 1)]),
    )
    if not (len(positives) and len(negatives)):
        return network
    holdout_slice = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
    holdout = np.concatenate([positives[holdout_slice], negatives[holdout_slice]])
    x_train = np.delete(features, holdout, axis=0)
    y_train = np.delete(labels, holdout)
    network = replace(
        network, mean=x_train.mean(axis=0), scale=x_train.std(axis=0) + 1e-3
    )
    _optimize_with_adam(network, x_train, y_train, steps, rng)
    temperature = fit_temperature(network.logits(features[holdout]), labels[holdout])
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    The labels are smoothed as in Platt scaling, so that a small, correctly classified sample does
    not lead to overconfidence.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])


def _optimize_with_adam(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = network.gradients(features[batch], labels[batch])
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for param, gradient, (moment1, moment2) in zip(
            network.parameters(), gradients, moments
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            param -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
