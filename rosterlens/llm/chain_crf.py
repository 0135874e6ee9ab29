"""A linear-chain conditional random field with two labels, good and bad."""

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_REMEMBERED_STEPS = 20
_MOST_STEPS = 500
_TOLERANCE = 1e-5


class NotConvergedWarning(RuntimeWarning):
    """Issued when a fit reaches the iteration limit before converging."""


@dataclass(frozen=True)
class ChainCrf:
    """Scores ``inputs @ weights`` per good item plus ``cohesion`` per pair of equal adjacent labels.

    Chains are processed in batches: ``chain_ids`` gives each item's chain, in ascending order.
    """

    weights: np.ndarray
    cohesion: float

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        chain_ids: np.ndarray,
        is_good: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood of the labels with L2 regularisation."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-1], params[-1]).loss(
                inputs, chain_ids, is_good
            )
            return loss + penalty * params @ params / 2, gradient + penalty * params

        best_params = _minimise(objective, np.zeros(inputs.shape[1] + 1))
        return cls(best_params[:-1], float(best_params[-1]))

    def marginals(self, inputs: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
        """Return each item's probability of being good, using the forward-backward algorithm."""
        unary, forward, backward = self._log_odds(inputs, chain_ids)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, inputs: np.ndarray, chain_ids: np.ndarray, is_good: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. the weights and cohesion."""
        unary, forward, backward = self._log_odds(inputs, chain_ids)
        edges = np.flatnonzero(np.diff(chain_ids) == 0)
        alpha, beta = forward[edges], backward[edges + 1]
        chain_ends = np.diff(chain_ids, append=-1) != 0
        log_partition = np.logaddexp(self.cohesion, alpha).sum()
        log_partition += np.logaddexp(0, forward[chain_ends]).sum()
        num_agreements = np.count_nonzero(is_good[edges] == is_good[edges + 1])
        agreement_logits = (
            self.cohesion + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
        )
        weight_gradient = np.einsum(
            "i,ij->j", _sigmoid(forward + backward - unary) - is_good, inputs
        )
        gradient = np.append(
            weight_gradient, _sigmoid(agreement_logits).sum() - num_agreements
        )
        return (
            log_partition - unary[is_good].sum() - self.cohesion * num_agreements,
            gradient,
        )

    def _log_odds(
        self, inputs: np.ndarray, chain_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unary, forward and backward log-odds; both passes include the unary term."""
        unary = np.einsum("ij,j->i", inputs, self.weights)
        return (
            unary,
            self._sweep(unary, chain_ids),
            self._sweep(unary[::-1], -chain_ids[::-1])[::-1],
        )

    def _sweep(self, unary: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
        """Run the forward recursion on all chains at once, advancing one item per step."""
        log_odds = unary.copy()
        has_next = np.append(np.diff(chain_ids) == 0, False)[: len(chain_ids)]
        frontier = np.flatnonzero(has_next & ~np.roll(has_next, 1))
        while len(frontier):
            prev = log_odds[frontier]
            frontier = frontier + 1
            log_odds[frontier] += np.logaddexp(prev + self.cohesion, 0) - np.logaddexp(
                prev, self.cohesion
            )
            frontier = frontier[has_next[frontier]]
        return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MOST_STEPS):
        step = _quasi_newton_step(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(value, 1):
            return params
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    warnings.warn(
        f"the fit has not converged in {_MOST_STEPS} steps", NotConvergedWarning, 2
    )
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step = (
            step
            + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
        )
    return step
