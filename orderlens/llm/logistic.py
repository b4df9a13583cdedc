"""Logistic regression for small samples, applied to large tables as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Logistic:
    """Weight of each feature, the constant, and the share of ones in the sample."""

    weights: dict[str, float]
    constant: float
    base_rate: float

    def log_odds(self, feature=F.col) -> Column:
        """Log-odds of a row; ``feature`` turns a name into its column."""
        total = F.lit(self.constant)
        for name, weight in self.weights.items():
            total = total + feature(name) * weight
        return total


def fit_logistic(sample: DataFrame, features: list[str], label: str, penalty: float = 1.0) -> Logistic:
    """Fit ``label`` (0 or 1) on ``features`` by Newton steps with a ridge penalty on scaled weights.

    ``sample`` is brought to the driver, so the caller bounds its rows.  Without rows of
    both kinds the weights are zero and the constant gives the smoothed share of ones.
    """
    rows = np.array(sample.select(*features, label).dropna().collect(), dtype=float).reshape(-1, len(features) + 1)
    x, y = rows[:, :-1], rows[:, -1]
    rate = (y.sum() + 0.5) / (len(y) + 1)
    weights = np.zeros(len(features) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(len(features)), np.ones(len(features)))
    if 0 < y.sum() < len(y):
        z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
        ridge = np.diag([penalty] * len(features) + [1e-6])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            step = np.linalg.solve((z.T * (p * (1 - p))) @ z + ridge, z.T @ (p - y) + ridge @ weights)
            weights -= np.clip(step, -3, 3)
    own = weights[:-1] / spread
    return Logistic(dict(zip(features, map(float, own))), float(weights[-1] - own @ mean), float(rate))


def sigmoid(log_odds: Column) -> Column:
    """Probability of ``log_odds``."""
    return 1 / (1 + F.exp(-log_odds))
