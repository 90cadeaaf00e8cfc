"""Linear regression from means and covariances, whose size is independent of the row count."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIR_FIELDS = ("index_a", "index_b", "n", "products", "mean_a", "low_a", "high_a")

# On the correlation scale, anything smaller is floating-point noise.
_NOISE_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Sufficient statistics for a linear fit. The label is the last variable."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, pairs: pa.StructArray) -> "Moments":
        """Build from one group of `operators.moments.vector_moments`. Assumes no missing values."""
        a, b, n, products, *stats = (
            pairs.field(name).to_numpy() for name in PAIR_FIELDS
        )
        _, first_pairs = np.unique(a, return_index=True)
        covariance = np.empty((len(first_pairs), len(first_pairs)))
        covariance[a, b] = covariance[b, a] = products / n
        return cls(int(n[0]), *(values[first_pairs] for values in stats), covariance)

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows."""
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = weight * (1 - weight) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + weight * delta, low, high, within + between)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant variables."""
        return np.sqrt(self.covariance.diagonal().clip(0)) * (self.low < self.high)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant variables."""
        scale = _safe_reciprocal(self.deviation)
        return self.covariance * scale * scale[:, None]


class LinearFit(NamedTuple):
    """A linear model on the original feature scale."""

    intercept: float
    coefficients: np.ndarray

    def rmse(self, moments: Moments) -> float:
        """Compute the RMSE from `moments`, without another pass over the data."""
        weights = np.append(-self.coefficients, 1.0)
        variance = max(weights @ moments.covariance @ weights, 0.0)
        return float(np.sqrt(variance + (weights @ moments.mean - self.intercept) ** 2))

    def standardized(self, moments: Moments) -> "LinearFit":
        """Return the equivalent model for features standardized by mean and sample stddev."""
        stddev = moments.deviation[:-1] * np.sqrt(moments.n / max(moments.n - 1, 1))
        intercept = self.intercept + self.coefficients @ moments.mean[:-1]
        return LinearFit(float(intercept), self.coefficients * stddev)


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


def _unscale_fit(weights: np.ndarray, moments: Moments) -> LinearFit:
    coefficients = (
        weights * moments.deviation[-1] * _safe_reciprocal(moments.deviation[:-1])
    )
    return LinearFit(
        float(moments.mean[-1] - coefficients @ moments.mean[:-1]), coefficients
    )


def elastic_net(moments: Moments, reg_param: float, l1_ratio: float) -> LinearFit:
    """Compute the exact minimizer of the objective MLlib's `LinearRegression` solves iteratively.

    Uses feature-sign search (Lee et al., "Efficient sparse coding algorithms", 2006): once the
    signs of the weights are known, a single linear solve gives the minimum.
    """
    correlation = moments.correlation
    target = correlation[:-1, -1]
    scaled_reg = reg_param * _safe_reciprocal(moments.deviation)[-1]
    l1_reg = scaled_reg * l1_ratio
    l2_reg = max(scaled_reg * (1 - l1_ratio), _NOISE_TOLERANCE)
    gram = correlation[:-1, :-1] + l2_reg * np.eye(len(target))
    weights, seen_signs = np.zeros_like(target), set()
    while (signs := np.sign(weights)).tobytes() not in seen_signs:
        seen_signs.add(signs.tobytes())
        neg_gradient = np.where(signs == 0, target - gram @ weights, 0.0)
        candidate = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[candidate]) > l1_reg + _NOISE_TOLERANCE:
            signs[candidate] = np.sign(neg_gradient[candidate])
            weights = _feature_sign_step(gram, target - l1_reg * signs, weights, signs)
    return _unscale_fit(weights, moments)


def _feature_sign_step(gram, target, weights, signs) -> np.ndarray:
    """Minimize for the given signs, removing weights that reach zero from the active set."""
    while True:
        active = np.flatnonzero(signs)
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(gram[np.ix_(active, active)], target[active])
        crossing = np.flatnonzero(solution * signs < 0)
        if not crossing.size:
            return solution
        step_sizes = weights[crossing] / (weights[crossing] - solution[crossing])
        weights = weights + step_sizes.min() * (solution - weights)
        signs[crossing[step_sizes.argmin()]] = 0


def iter_forward_selection(
    moments: Moments, min_gain: float
) -> Iterator[tuple[int, LinearFit]]:
    """Greedily add the feature that reduces the MSE most, until no gain exceeds `min_gain`.

    Yields the index of each added feature and the unregularized fit at that step. Gains within
    `min_gain` of the best are treated as ties and resolved by the lowest feature index.
    """
    correlation = residual = moments.correlation
    selected = []
    while True:
        residual_variance = residual.diagonal()[:-1]
        gains = (residual[:-1, -1] * moments.deviation[-1]) ** 2
        gains *= _safe_reciprocal(
            residual_variance * (residual_variance > _NOISE_TOLERANCE)
        )
        if not gains.max() > min_gain:
            return
        best = int((gains >= gains.max() - min_gain).argmax())
        selected.append(best)
        residual = (
            residual - np.outer(residual[best], residual[best]) / residual[best, best]
        )
        gram = correlation[np.ix_(selected, selected)]
        weights = np.zeros_like(gains)
        weights[selected] = np.linalg.solve(gram, correlation[selected, -1])
        yield best, _unscale_fit(weights, moments)
