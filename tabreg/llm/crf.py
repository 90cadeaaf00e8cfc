"""A linear-chain conditional random field with boolean labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as the weighted features of its True items plus its transitions."""

    weights: np.ndarray
    transitions: np.ndarray  # Indexed by [previous label, next label]

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence delimited by `bounds`. Ties resolve to True."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, only the score margin between the best True and False paths matters.
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(bounds.tolist()):
            for t in range(start + 1, end):
                prev = margins[t - 1]
                margins[t] += max(trans_01, prev + trans_11) - max(
                    trans_00, prev + trans_10
                )
            threshold = 0.0
            for t in reversed(range(start, end)):
                labels[t] = margins[t] >= threshold
                threshold = trans_01 - trans_11 if labels[t] else trans_00 - trans_10
        return np.array(labels, bool)

    def posteriors(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal probability of True and the expected transition counts.

        Runs forward-backward on equal-length sequences: `features[sequence, item, feature]`.
        """
        scores = np.stack(
            [np.zeros(features.shape[:2]), features @ self.weights], axis=-1
        )
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for t in range(1, scores.shape[1]):
            incoming = forward[:, t - 1, :, None] + self.transitions
            forward[:, t] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = self.transitions + (scores[:, -t] + backward[:, -t])[:, None]
            backward[:, -t - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        backward -= np.logaddexp(*forward[:, -1].T)[:, None, None]
        pair_logp = (
            forward[:, :-1, :, None]
            + self.transitions
            + (scores + backward)[:, 1:, None]
        )
        return np.exp(forward + backward)[..., 1], np.exp(pair_logp).sum(axis=(0, 1))


def fit_crf(
    features: np.ndarray, labels: np.ndarray, prior: LinearChainCRF, n_iter: int = 200
) -> LinearChainCRF:
    """Fit labelled sequences by MAP estimation, with a unit Gaussian prior centered on `prior`.

    Uses resilient propagation (Rprop): a parameter's step size grows while its gradient keeps
    the same sign, and is halved when the sign flips.
    """
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    mean = np.append(prior.weights, prior.transitions)
    params = mean
    step = np.full(len(mean), 0.1)
    prev_sign = np.zeros(len(mean))
    model = prior
    for _ in range(n_iter):
        marginals, expected = model.posteriors(features)
        weight_grad = np.tensordot(labels - marginals, features)
        grad_sign = np.sign(
            np.append(weight_grad, observed - expected.ravel()) - (params - mean)
        )
        sign_flipped = grad_sign * prev_sign < 0
        step = np.where(
            sign_flipped, step / 2, np.minimum(step * 1.2 ** np.abs(prev_sign), 1.0)
        )
        prev_sign = np.where(sign_flipped, 0.0, grad_sign)
        params = params + step * prev_sign
        model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
    return model
