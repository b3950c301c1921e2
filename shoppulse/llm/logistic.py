"""In-memory logistic regression for a bounded sample with few features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 25


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logit(probability: float) -> float:
    """Compute the inverse of ``sigmoid``, clipping the input so the result is finite at 0 and 1."""
    clipped = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(clipped / (1 - clipped)))


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row."""
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float
    ) -> LogisticModel:
        """Fit by Newton's method, with an L2 penalty of ``ridge`` on the weights of the standardised features.

        Labels are smoothed with a pseudocount of one, as in Platt scaling, so the model stays finite
        for separable classes, a single class or empty input.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = features.mean(axis=0, dtype=float)
        std = np.maximum(features.std(axis=0, dtype=float), 0.01)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        penalty = np.append(np.full(len(mean), ridge), 1e-9)

        def loss(coefficients: np.ndarray) -> float:
            margins = design @ coefficients
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + penalty @ coefficients**2 / 2

        params = np.zeros(len(penalty))
        for _ in range(NEWTON_STEPS):
            probabilities = sigmoid(design @ params)
            gradient = design.T @ (probabilities - targets) + penalty * params
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < 1e-3:
                break
            current_loss = loss(params)
            while loss(params - step) > current_loss:
                step /= 2
            params -= step
        weights = params[:-1] / std
        return cls(weights, float(params[-1] - mean @ weights))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy calibrated by Platt scaling. The calibration rows must be held out from training."""
        calibrator = LogisticModel.fit(
            self.margins(features)[:, None], labels, ridge=1e-3
        )
        return LogisticModel(
            self.weights * calibrator.weights[0],
            self.bias * calibrator.weights[0] + calibrator.bias,
        )
