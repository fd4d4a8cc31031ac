"""Log loss of a linear model on a block of rows, and a Newton solver for the loss summed across blocks.

A model with one row of coefficients is binary; with more it is a softmax. The last coefficient is the intercept.
"""

from collections.abc import Callable

import numpy as np

from tapewise.functions.numbers import MIN_STDDEV

LossTerms = tuple[float, np.ndarray, np.ndarray]

# Newton's method converges quadratically, so stop after a step whose predicted loss reduction is below this value.
LOSS_TOLERANCE = 1e-9
MIN_STEP_SIZE = 2.0**-30


def safe_scale(stddevs: np.ndarray) -> np.ndarray:
    """Return the standard deviations to scale features by, substituting 1 for constant features."""
    return np.where(stddevs < MIN_STDDEV, 1.0, stddevs)


def log_normalizer(margins: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp term to subtract from margins of shape (outputs, rows) to get log probabilities."""
    if len(margins) == 1:
        return np.logaddexp(0, margins[0])
    max_margin = margins.max(axis=0)
    return max_margin + np.log(np.exp(margins - max_margin).sum(axis=0))


def class_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins to per-class probabilities, or to the probability of class 1 for a single output."""
    return np.exp(margins - log_normalizer(margins))


def one_hot(class_indices: np.ndarray, num_outputs: int) -> np.ndarray:
    """One-hot encode class indices as targets of shape (outputs, rows). A single output represents class 1."""
    return class_indices == (
        np.arange(num_outputs)[:, None] if num_outputs > 1 else np.ones((1, 1))
    )


def compute_loss_terms(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, coefs: np.ndarray
) -> LossTerms:
    """Return the weighted log loss, gradient and Hessian for a block of rows. All three are additive across blocks."""
    num_outputs, num_coefs = coefs.shape
    design = np.column_stack([features, np.ones(len(features))])
    margins = coefs @ design.T
    targets = one_hot(labels, num_outputs)
    normalizer = log_normalizer(margins)
    probabilities = np.exp(margins - normalizer)
    hessian = np.empty((num_outputs, num_coefs, num_outputs, num_coefs))
    for i in range(num_outputs):
        for j in range(i + 1):
            curvature = weights * probabilities[i] * ((i == j) - probabilities[j])
            hessian[i, :, j, :] = hessian[j, :, i, :] = (design.T * curvature) @ design
    loss = weights @ (normalizer - (targets * margins).sum(axis=0))
    return (
        loss,
        (((probabilities - targets) * weights) @ design).ravel(),
        hessian.reshape(coefs.size, coefs.size),
    )


def minimize(
    loss_fn: Callable[[np.ndarray], LossTerms],
    initial_coefs: np.ndarray,
    penalty: float,
    max_iterations: int,
) -> np.ndarray:
    """Return the coefficients minimising the loss plus ``penalty`` times half their squared norm, excluding intercepts."""
    is_intercept = (
        np.arange(initial_coefs.size) % initial_coefs.shape[1]
        == initial_coefs.shape[1] - 1
    )
    ridge = penalty * ~is_intercept
    # Softmax is invariant to shifting all intercepts, so add curvature in that direction to keep the step unique.
    penalty_hessian = np.diag(ridge + 1e-12) + np.outer(is_intercept, is_intercept) * (
        len(initial_coefs) > 1
    )

    def compute_penalized_terms(flat_coefs: np.ndarray) -> LossTerms:
        loss, gradient, hessian = loss_fn(flat_coefs.reshape(initial_coefs.shape))
        return (
            loss + ridge @ flat_coefs**2 / 2,
            gradient + ridge * flat_coefs,
            hessian + penalty_hessian,
        )

    coefs = initial_coefs.ravel()
    loss, gradient, hessian = compute_penalized_terms(coefs)
    for _ in range(max_iterations):
        step = np.linalg.solve(hessian, gradient)
        step_size = 1.0
        if gradient @ step < max(LOSS_TOLERANCE, 1e-12 * loss):
            return (coefs - step).reshape(initial_coefs.shape)
        while (trial_terms := compute_penalized_terms(coefs - step_size * step))[
            0
        ] > loss:
            step_size /= 2
            if step_size < MIN_STEP_SIZE:
                return coefs.reshape(initial_coefs.shape)
        coefs, (loss, gradient, hessian) = coefs - step_size * step, trial_terms
    return coefs.reshape(initial_coefs.shape)
