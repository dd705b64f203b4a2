"""Generalised Stirling numbers S(c, t): the weighted count of seatings of c customers at t tables (Teh, 2006)."""

from __future__ import annotations

import math

import numpy as np

# Nodes and weights of the trapezoid rule on the positive axis, after a double-exponential change of variable.
_STEP = 1 / 8
_GRID = np.arange(-3.25, 6, _STEP)
_NODES = np.exp(_GRID - np.exp(-_GRID))
_WEIGHTS = _STEP * _NODES * (1 + np.exp(-_GRID))


def log_stirling_table(discount: float, limit: int) -> np.ndarray:
    """Tabulate log S(c, t) at index [c, t] by recurrence: each new customer opens a table or joins an existing one."""
    table = np.full((limit + 1, limit + 1), -np.inf)
    np.fill_diagonal(table, 0)
    for c in range(1, limit):
        log_join_weights = (
            np.log(c - discount * np.arange(1, c + 1)) + table[c, 1 : c + 1]
        )
        table[c + 1, 1 : c + 1] = np.logaddexp(table[c, :c], log_join_weights)
    return table


def _log_side_length(cotangent: np.ndarray, angle: np.ndarray) -> np.ndarray:
    """Compute log |1 - z| for the triangle (0, 1, z), given the cotangent of its angle at 0 and its angle at 1."""
    tan_half = np.tan(angle / 2)
    return -np.log1p(2 * tan_half * (cotangent - tan_half) / (1 + tan_half * tan_half))


def _log_integral(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log of the integral of |w| ** t / |z| ** c over arg w, along the path where t * arg w = c * arg z."""
    ratio = tables / customers
    saddle = np.maximum((discount * ratio) ** (1 / (1 - discount)), 1 / customers)
    width = saddle ** (discount - 0.5) / np.sqrt(customers - tables)
    scale = 1 / (1 + width * _NODES * (1 - discount * ratio) / (np.pi * (1 - discount)))
    arg_w = width * _NODES * scale
    arg_z = ratio * arg_w
    cot_w = 1 / np.tan(arg_w)
    cot_z = 1 / np.tan(arg_z)
    low = 1e-60
    high = (np.pi - arg_z) * (1 - 1e-15)
    # Solve |1 - w| = |1 - z| ** discount for the angle of z at 1. The angle can be tiny, so bisect in log space.
    for _ in range(60):
        angle = np.sqrt(low * high)
        too_small = discount * _log_side_length(cot_z, angle) < _log_side_length(
            cot_w, discount * angle
        )
        low = np.where(too_small, angle, low)
        high = np.where(too_small, high, angle)
    w = np.sin(discount * angle) / np.sin(discount * angle + arg_w)
    z = np.sin(angle) / np.sin(angle + arg_z)
    return np.logaddexp.reduce(
        tables * np.log(w)
        - customers * np.log(z)
        + np.log(width * _WEIGHTS * scale**2),
        1,
    )


def log_stirling_at(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Evaluate log S(c, t) in constant time per point. Intended for hundreds of customers or more.

    With w = 1 - (1 - z) ** discount, S(c, t) is a multiple of the coefficient of z ** c in w ** t. Along the path of
    steepest descent, its Cauchy integral has a smooth, positive integrand, so a few dozen quadrature nodes achieve
    close to double precision.
    """
    pairs = np.stack(np.broadcast_arrays(customers, tables)).astype(float)
    (c, t), inverse = np.unique(pairs.reshape(2, -1), axis=1, return_inverse=True)
    log_values = np.zeros(len(c))
    below_diagonal = t < c
    c = c[below_diagonal]
    t = t[below_diagonal]
    log_gamma = np.vectorize(math.lgamma, [float])
    log_factor = (
        log_gamma(c) - log_gamma(t) - t * math.log(discount) - math.log(math.pi)
    )
    log_values[below_diagonal] = log_factor + _log_integral(
        c[:, None], t[:, None], discount
    )
    return log_values[inverse].reshape(pairs.shape[1:])
