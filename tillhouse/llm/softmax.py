"""Softmax loss and optimiser shared by the small NumPy classifiers."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def balanced_errors(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the class-balanced cross-entropy loss with respect to the logits."""
    errors = softmax(logits)
    errors[np.arange(len(labels)), labels] -= 1
    return errors / (logits.shape[1] * np.bincount(labels)[labels, None])


class Adam:
    """In-place Adam optimiser with per-parameter learning rates (Kingma and Ba, 2015).

    The moment estimates decay quickly because training uses full-batch gradients.
    """

    _MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.9

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rates: Sequence
    ) -> None:
        self._slots = [
            (parameter, lr, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter, lr in zip(parameters, learning_rates, strict=True)
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        for (parameter, lr, mean, mean_sq), gradient in zip(
            self._slots, gradients, strict=True
        ):
            mean += (1 - self._MEAN_DECAY) * (gradient - mean)
            mean_sq += (1 - self._SQUARE_DECAY) * (gradient**2 - mean_sq)
            rms = np.sqrt(mean_sq / (1 - self._SQUARE_DECAY**self._steps)) + 1e-9
            parameter -= lr * mean / (1 - self._MEAN_DECAY**self._steps) / rms
