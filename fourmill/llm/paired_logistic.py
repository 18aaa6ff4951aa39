"""Sparse logistic regression with counterfactual logit pairing.

With weights w >= 0, the loss is

    sum of log losses + pairing * sum of (logit - counterfactual logit) ** 2
                      + shrinkage * sum of (cost * w + RIDGE * w ** 2 / 2).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fourmill.llm.tokens import Ragged
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# The L2 penalty spreads weight across co-occurring features, where lasso alone would select one.
RIDGE = 1.0

# Convergence tolerance for each component of the projected gradient.
TOLERANCE = 1e-3

_NEWTON_STEPS = 200
_CONJUGATE_STEPS = 30
_MAX_STEP_HALVINGS = 40


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Infinite inputs are supported."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LossGradients(NamedTuple):
    """Loss gradients with respect to each example's logit and counterfactual logit gap."""

    logits: np.ndarray
    gaps: np.ndarray

    def on(self, present: Ragged, removed: Ragged, added: Ragged) -> np.ndarray:
        """Return the gradient with respect to each feature weight, excluding regularization."""
        return (
            _sum_by_feature(present, self.logits)
            + _sum_by_feature(removed, self.gaps)
            - _sum_by_feature(added, self.gaps)
        )


@dataclass(frozen=True)
class PairedLogistic:
    """Objective and solver for logistic regression with logit pairing.

    For each feature, ``holders`` lists the examples that contain it. ``lost`` and ``gained`` list
    the examples whose counterfactual removes or adds it.
    """

    labels: np.ndarray
    holders: Ragged
    lost: Ragged
    gained: Ragged
    costs: np.ndarray
    pairing: float
    shrinkage: float

    def pulls(self, weights: np.ndarray, bias: float) -> LossGradients:
        """Return the per-example loss gradients at the given weights and bias."""
        logits, gaps = self._apply(np.append(weights, bias))
        return LossGradients(sigmoid(logits) - self.labels, 2 * self.pairing * gaps)

    def minimise(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit the weights and bias with the projected Newton method, starting from ``weights``."""
        params = np.append(
            weights, np.log(self.labels.mean() / (1 - self.labels.mean()))
        )
        lower_bounds = np.append(np.zeros(len(weights)), -np.inf)
        for _ in range(_NEWTON_STEPS):
            grad = self._gather(
                self.pulls(params[:-1], params[-1]), self.costs + RIDGE * params[:-1]
            )
            if np.abs(np.minimum(grad, params - lower_bounds)).max() < TOLERANCE:
                break
            step, loss = self._newton_step(params, grad, lower_bounds), self._loss(
                params
            )
            trials = (
                np.maximum(params + step / 2**n, lower_bounds)
                for n in range(_MAX_STEP_HALVINGS)
            )
            next_params = next(
                (trial for trial in trials if self._loss(trial) < loss), None
            )
            if next_params is None:
                break
            params = next_params
        return params[:-1], float(params[-1])

    def _apply(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's logit and logit gap. ``params`` is the weights, then the bias."""
        present, removed, added = (
            np.bincount(
                postings.values,
                np.repeat(params[:-1], postings.lengths),
                len(self.labels),
            )
            for postings in (self.holders, self.lost, self.gained)
        )
        return present + params[-1], removed - added

    def _gather(
        self, loss_grads: LossGradients, penalty_grads: np.ndarray
    ) -> np.ndarray:
        weight_grads = (
            loss_grads.on(self.holders, self.lost, self.gained)
            + self.shrinkage * penalty_grads
        )
        return np.append(weight_grads, loss_grads.logits.sum())

    def _loss(self, params: np.ndarray) -> float:
        (logits, gaps), weights = self._apply(params), params[:-1]
        data_loss = (
            np.logaddexp(0, logits) - self.labels * logits + self.pairing * gaps**2
        ).sum()
        return (
            data_loss
            + self.shrinkage * (weights * (self.costs + RIDGE * weights / 2)).sum()
        )

    def _newton_step(
        self, params: np.ndarray, grad: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Compute a Newton step using preconditioned conjugate gradients on the free variables.

        A weight is free if a coordinate-wise Newton step would leave it above zero.
        """
        probs = sigmoid(self._apply(params)[0])
        curvature = probs * (1 - probs)
        pairing_diag = 2 * self.pairing * (self.lost.lengths + self.gained.lengths)
        hessian_diag = np.append(
            _sum_by_feature(self.holders, curvature) + pairing_diag, curvature.sum()
        )
        hessian_diag += self.shrinkage * RIDGE + TOLERANCE
        is_free = params - grad / hessian_diag > lower_bounds
        step = np.where(is_free, 0, lower_bounds - params)
        residual = -grad * is_free
        direction = residual / hessian_diag
        sq_norm = initial_sq_norm = (residual * direction).sum()
        for _ in range(_CONJUGATE_STEPS):
            if sq_norm <= 1e-2 * initial_sq_norm:
                break
            logits, gaps = self._apply(direction)
            grad_deltas = LossGradients(curvature * logits, 2 * self.pairing * gaps)
            hessian_product = (
                is_free * self._gather(grad_deltas, RIDGE * direction[:-1])
                + TOLERANCE * direction
            )
            step_size = sq_norm / (direction * hessian_product).sum()
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            sq_norm, prev_sq_norm = (residual**2 / hessian_diag).sum(), sq_norm
            direction = residual / hessian_diag + sq_norm / prev_sq_norm * direction
        return step


def _sum_by_feature(postings: Ragged, values: np.ndarray) -> np.ndarray:
    return np.bincount(
        postings.rows, values[postings.values], len(postings.lengths)
    ).astype(float)
