"""A linear-chain conditional random field (CRF) with binary good/bad labels, vectorised over many sequences.

A labelling's score is the sum of the emission scores (``evidence``) of its good lines, plus a transition weight
(``coupling``) for each adjacent pair with the same label. Emission scores are linear in the features of the
current, previous and next line. Sequences are concatenated, and ``positions`` indexes the lines of each from 0.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clipping limit for log odds: probabilities saturate in floating point here, but exp() does not yet overflow.
_CERTAIN_LOG_ODDS = 100.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _forward(
    emissions: np.ndarray, positions: np.ndarray, coupling: float
) -> np.ndarray:
    """Return the log odds that each line is good, given its sequence's emissions up to and including that line.

    Transfer matrices are multiplied with a parallel prefix scan, so a sequence of n lines takes log n steps.
    """
    self_transition = np.where(positions > 0, np.exp(coupling), 1.0)
    odds = np.exp(emissions)
    products = np.array(
        [[self_transition, odds], [np.ones_like(odds), self_transition * odds]]
    )
    stride = 1
    while len(lines := np.flatnonzero(positions >= stride)):
        left = products[:, :, lines - stride]
        right = products[:, :, lines]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, lines] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def _backward(
    emissions: np.ndarray, positions: np.ndarray, coupling: float
) -> np.ndarray:
    """Return the log odds that each line is good, given the emissions from that line to the end of its sequence."""
    lengths = np.diff(np.flatnonzero(positions == 0), append=len(positions))
    reverse_positions = np.repeat(lengths, lengths) - 1 - positions
    return _forward(emissions[::-1], reverse_positions[::-1], coupling)[::-1]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. ``weights`` has one row per feature, and columns for the current, previous and next line."""

    weights: np.ndarray
    coupling: float

    def evidence(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        emissions, prev_scores, next_scores = (features @ self.weights).T
        same_sequence = positions[1:] > 0
        emissions[1:] += same_sequence * prev_scores[:-1]
        emissions[:-1] += same_sequence * next_scores[1:]
        return emissions.clip(-_CERTAIN_LOG_ODDS, _CERTAIN_LOG_ODDS)

    def marginals(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, using the forward-backward algorithm."""
        emissions = self.evidence(features, positions)
        return _sigmoid(
            _forward(emissions, positions, self.coupling)
            + _backward(emissions, positions, self.coupling)
            - emissions
        )

    def loss(
        self, features: np.ndarray, positions: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient with respect to the weights, then the coupling."""
        emissions = self.evidence(features, positions)
        self_transition = np.exp(self.coupling)
        forward = _forward(emissions, positions, self.coupling)
        backward = _backward(emissions, positions, self.coupling)
        edge_ends = np.flatnonzero(positions > 0)
        prev_prob = _sigmoid(forward[edge_ends - 1])
        curr_prob = _sigmoid(backward[edge_ends])
        same_label_count = np.sum(labels[edge_ends] == labels[edge_ends - 1])

        log_partition = (
            np.logaddexp(0, forward).sum()
            + np.log(prev_prob + (1 - prev_prob) * self_transition).sum()
        )
        same_prob = prev_prob * curr_prob + (1 - prev_prob) * (1 - curr_prob)
        expected_same_label_count = np.sum(
            same_prob * self_transition / (same_prob * self_transition + 1 - same_prob)
        )
        errors = np.zeros((len(labels), 3))
        errors[:, 0] = _sigmoid(forward + backward - emissions) - labels
        errors[edge_ends - 1, 1], errors[edge_ends, 2] = (
            errors[edge_ends, 0],
            errors[edge_ends - 1, 0],
        )
        gradient = np.append(
            features.T @ errors, expected_same_label_count - same_label_count
        )
        return (
            log_partition - emissions @ labels - self.coupling * same_label_count,
            gradient,
        )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth convex function using BFGS with a backtracking line search, starting from the origin."""
    point = np.zeros(num_params)
    inv_hessian = np.eye(num_params)
    value, gradient = objective(point)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -(step @ gradient) < 1e-3:
            break
        step /= max(1.0, np.abs(step).max())
        while (trial := objective(point + step))[0] > value + 1e-4 * (
            step @ gradient
        ) + 1e-9:
            step /= 4
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 0:
            projection = np.eye(num_params) - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        point, (value, gradient) = point + step, trial
    return point


def fit_crf(
    features: np.ndarray,
    positions: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    max_iter: int = 100,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, penalised by ``l2_penalty`` times half the sum of squared parameters."""

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-1].reshape(-1, 3), parameters[-1])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(features, positions, labels)
        return (
            loss + l2_penalty * (parameters @ parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    return build_model(_minimize_bfgs(objective, 3 * features.shape[1] + 1, max_iter))
