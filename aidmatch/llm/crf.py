"""A binary linear-chain conditional random field, vectorized over concatenated sequences."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np


class LinearChainCRF(NamedTuple):
    """Scores a labeling as ``features @ weights`` at each label 1, plus ``transitions[a, b]`` per a-to-b transition.

    The ``is_start`` mask passed to each method marks the first element of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def _passes(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each element's log potentials by (previous, current) label, and its forward and backward log sums."""
        log_potentials = np.where(is_start[:, None, None], 0.0, self.transitions)
        log_potentials[:, :, 1] += (features @ self.weights)[:, None]
        is_end = np.roll(is_start, -1)
        backward_potentials = np.where(
            is_end[:, None, None],
            0.0,
            np.roll(log_potentials, -1, axis=0).transpose(0, 2, 1),
        )
        return (
            log_potentials,
            _forward_log_sums(log_potentials, is_start),
            _forward_log_sums(backward_potentials[::-1], is_end[::-1])[::-1],
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its whole sequence."""
        _, forward, backward = self._passes(features, is_start)
        log_scores = forward + backward
        return np.exp(
            log_scores[:, 1] - np.logaddexp(log_scores[:, 0], log_scores[:, 1])
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> Self:
        """Maximize the log-likelihood of ``labels`` minus ``l2_penalty`` / 2 times the squared parameter norm."""
        labels = labels.astype(int)
        has_previous = ~is_start
        is_end = np.roll(is_start, -1)
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(params: np.ndarray) -> Self:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_potentials, forward, backward = build_model(params)._passes(
                features, is_start
            )
            log_z = np.logaddexp.reduce(forward + backward, axis=1)
            log_edge_marginals = (
                np.roll(forward, 1, axis=0)[:, :, None]
                + log_potentials
                + backward[:, None, :]
                - log_z[:, None, None]
            )
            positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
            expected = np.concatenate(
                [
                    positive_probs @ features,
                    np.exp(log_edge_marginals[has_previous]).sum(axis=0).ravel(),
                ]
            )
            loss = (
                log_z[is_end].sum()
                - observed @ params
                + l2_penalty * params @ params / 2
            )
            return loss, expected - observed + l2_penalty * params

        return build_model(_minimize_bfgs(loss_and_gradient, np.zeros(len(observed))))


def _forward_log_sums(log_potentials: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp over all paths from the start of the sequence to each element and label.

    Prefix products of the potential matrices are computed by doubling, so the pass count is logarithmic in length.
    """
    indices = np.arange(len(log_potentials))
    position_in_sequence = indices - np.maximum.accumulate(
        np.where(is_start, indices, 0)
    )
    products, stride = log_potentials.copy(), 1
    while len(indices := indices[position_in_sequence[indices] >= stride]):
        left = products[indices - stride]
        right = products[indices]
        products[indices] = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        stride *= 2
    return products[:, 0]


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a smooth convex ``objective`` that returns (value, gradient)."""
    value, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity
    for _ in range(200):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-4 * max(value, 1):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
        params, (value, gradient) = params + step, trial
    return params
