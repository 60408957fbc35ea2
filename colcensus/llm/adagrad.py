"""AdaGrad optimizer used to train both conditional random field (CRF) models."""

from __future__ import annotations

import numpy as np


class AdaGrad:
    """Gradient ascent on zero-initialized weights with per-weight adaptive learning rates (Duchi et al., 2011)."""

    def __init__(self, shape: tuple[int, ...], learning_rate: float) -> None:
        self.weights = np.zeros(shape, np.float32)
        # Start the squared-gradient accumulator above zero so a feature seen once does not take a full step.
        self._pulled = np.ones(shape, np.float32)
        self._rate = learning_rate

    def climb(self, gradient: np.ndarray) -> None:
        self._pulled += gradient**2
        self.weights += self._rate * gradient / np.sqrt(self._pulled)

    def climb_features(
        self, feature_ids: np.ndarray, sample_ids: np.ndarray, errors: np.ndarray
    ) -> None:
        """Update (label, feature) weights from (sample, label) errors; ``sample_ids[i]`` has feature ``feature_ids[i]``."""
        num_features = self.weights.shape[1]
        self.climb(
            np.array(
                [
                    np.bincount(feature_ids, error[sample_ids], num_features)
                    for error in errors.T
                ],
                np.float32,
            )
        )
