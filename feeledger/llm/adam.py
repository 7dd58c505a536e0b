"""The Adam optimizer (Kingma and Ba, 2015), shared by the NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates named weight arrays in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self._weights = weights
        self.rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Perform one optimization step."""
        self._steps += 1
        # Moments are stored as decayed sums. Scaling the step size avoids rescaling the arrays.
        rms_scale = (1 - _SQUARE_DECAY) ** 0.5
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        step_size = self.rate * bias_correction * (1 - _MEAN_DECAY) / rms_scale
        for name, gradient in gradients.items():
            moment1 = self._means[name]
            moment2 = self._squares[name]
            update = np.square(gradient)
            moment1 *= _MEAN_DECAY
            moment1 += gradient
            moment2 *= _SQUARE_DECAY
            moment2 += update
            np.sqrt(moment2, out=update)
            update += 1e-8 / rms_scale
            np.divide(moment1, update, out=update)
            update *= step_size
            self._weights[name] -= update


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
