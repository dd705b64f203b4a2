"""A Gibbs step for the Pitman-Yor Chinese restaurant process: resample the seating of all customers of a dish.

Predictions depend on a seating only through its table count. Marginalising over all seatings of c customers, the
probability of t tables is proportional to S(c, t) * rate ** t. S is the generalised Stirling number for the discount
(Teh, 2006), and the rate is the weight of opening a new table for the dish.
"""

from __future__ import annotations

import math

import numpy as np

from tonemill.llm.stirling import log_stirling_table, log_stirling_at

# Use a lookup table up to this many customers, and rejection sampling above it. Both methods are exact.
MAX_TABULATED_CUSTOMERS = 256

# Switch samplers above this table count, since simulating t tables one by one takes up to O(t ** 1.5) time.
_LARGE_TABLE_COUNT = 1_000
_PROPOSAL_BATCH_SIZE = 1 << 18
_MAX_ATTEMPTS = 64


def _initial_proposal_weights(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Find the proposal's second-table weight that maximises the acceptance rate. This only affects performance."""

    def approx_harmonic(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.log((end + 0.5) / (start + 0.5)) + 1 / start - 1 / end

    low, high = np.minimum(rates, 1e-3), rates
    for _ in range(40):
        mid = np.sqrt(low * high)
        peak_tables = np.minimum(np.ceil((rates - mid) / discount), customers - 1)
        table_term = (
            approx_harmonic(mid / discount, mid / discount + peak_tables) / discount
        )
        too_low = (
            approx_harmonic(mid - discount + 1, mid - discount + customers) < table_term
        )
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return high


def _rejection_sample_tables(
    params: np.ndarray, cutoff: int, discount: float, random: np.random.Generator
) -> np.ndarray:
    """Propose a table count for each (customers, rate, initial weight, threshold), returning 0 where it is rejected.

    In the Pitman-Yor stick-breaking construction, each table scales the remaining mass by a beta variate, and the next
    table opens after a geometric number of customers. Sampling table by table thus avoids iterating over customers.
    """
    customers, rates, initial_weights, threshold = params[:, :, None]
    weights = initial_weights + discount * np.arange(cutoff)
    tail_mass = random.beta(weights, 1 - discount).cumprod(axis=1)
    with np.errstate(divide="ignore", over="ignore"):
        arrivals = np.cumsum(
            1
            + np.floor(random.exponential(size=weights.shape) / -np.log1p(-tail_mass)),
            axis=1,
        )
    new_tables = (arrivals < customers).sum(axis=1, keepdims=True)
    log_ratios = np.insert(np.log(rates / weights).cumsum(axis=1), 0, 0, axis=1)
    log_bound = log_ratios.max(
        axis=1, keepdims=True, initial=0, where=np.arange(cutoff + 1) < customers
    )
    return (
        (1 + new_tables)
        * (log_bound - np.take_along_axis(log_ratios, new_tables, axis=1) <= threshold)
    ).ravel()


def crowd_tables(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection, using a Pitman-Yor process as the proposal distribution.

    The proposal has the same S(c, t), but replaces the constant rate with a weight that grows with each table. The
    target-to-proposal ratio peaks where that weight reaches the rate, then decays fast enough to truncate soon after.
    """
    weights = _initial_proposal_weights(customers, rates, discount)
    tables = np.zeros(len(customers), np.int64)
    attempts = 1
    while len(pending := np.flatnonzero(tables == 0)):
        dish_ids = np.repeat(pending, attempts)
        threshold = random.exponential(size=len(dish_ids))
        tail_margin = (
            3 + 2 * threshold + np.sqrt(2 * threshold * rates[dish_ids] / discount)
        )
        max_tables = np.minimum(
            (rates - weights)[dish_ids] / discount + tail_margin, customers[dish_ids]
        )
        cutoffs = 2 ** np.ceil(np.log2(max_tables)).astype(np.int64)
        samples = np.zeros(len(dish_ids), np.int64)
        params = np.array(
            [customers[dish_ids], rates[dish_ids], weights[dish_ids], threshold]
        )
        for cutoff in np.unique(cutoffs):
            indices = np.flatnonzero(cutoffs == cutoff)
            for batch in np.array_split(
                indices, 1 + len(indices) * cutoff // _PROPOSAL_BATCH_SIZE
            ):
                samples[batch] = _rejection_sample_tables(
                    params[:, batch], cutoff, discount, random
                )
        samples = samples.reshape(-1, attempts)
        tables[pending] = samples[np.arange(len(samples)), (samples > 0).argmax(axis=1)]
        attempts = min(2 * attempts, _MAX_ATTEMPTS)
    return tables


def _estimate_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Return three table counts about a standard deviation apart, using the saddle point. This only affects speed."""
    low, high = -300.0, -1e-100
    for _ in range(64):
        mid = -np.sqrt(low * high)
        y, z = np.exp(mid), -np.expm1(mid)
        covariance = rates * z * y ** (discount - 1)
        too_many = covariance + (1 - discount) * z / y > customers - 1
        low = np.where(too_many, mid, low)
        high = np.where(too_many, high, mid)
    mean = np.clip(
        np.rint(1 + rates * -np.expm1(discount * mid) / discount), 2, customers - 1
    )
    explained_variance = covariance**2 / (
        covariance * (1 + (1 - discount) * z / y) + (1 - discount) * z / y**2
    )
    stddev = np.rint(np.sqrt(np.maximum(mean - explained_variance, 1)))
    return np.array(
        [np.maximum(mean - stddev, 1), mean, np.minimum(mean + stddev, customers)]
    )


def vast_tables(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection, in time independent of the number of customers and tables.

    S(c, t) is log-concave in t (Kurtz, 1972), so a chord extended past its endpoints bounds the log probabilities from
    above. Two chords through three points therefore give an envelope of four geometric segments (Gilks, 1992).
    """

    def log_prob(dish_ids: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return log_stirling_at(customers[dish_ids], tables, discount) + tables * np.log(
            rates[dish_ids]
        )

    pending = np.arange(len(customers))
    tables = np.zeros(len(customers), np.int64)
    low, mean, high = knots = _estimate_table_counts(customers, rates, discount)
    knot_log_probs = log_prob(pending, knots)
    slopes = np.tile(np.diff(knot_log_probs, axis=0) / np.diff(knots, axis=0), (2, 1))
    starts = np.array([np.ones_like(low), low + 1, mean + 1, high])
    ends = np.array([low, mean, high - 1, customers])
    peaks = np.where(slopes > 0, ends, starts)
    decays = np.maximum(np.abs(slopes), 1e-30)
    spans = np.expm1(-decays * (ends - starts + 1))
    with np.errstate(divide="ignore"):
        log_masses = slopes * (peaks - mean) + np.log(spans / np.expm1(-decays))
    while len(pending):
        segment = (
            log_masses[:, pending] + random.gumbel(size=(4, len(pending)))
        ).argmax(axis=0), pending
        steps = np.floor(
            -np.log1p(random.random(len(pending)) * spans[segment]) / decays[segment]
        )
        samples = np.clip(
            peaks[segment] + np.where(slopes[segment] > 0, -steps, steps),
            starts[segment],
            ends[segment],
        )
        tables[pending] = samples
        envelope = knot_log_probs[1, pending] + slopes[segment] * (
            samples - mean[pending]
        )
        pending = pending[
            envelope - log_prob(pending, samples)
            > random.exponential(size=len(pending))
        ]
    return tables


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from its exact distribution, using the fastest sampler for its size."""
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-100)
    log_stirling = log_stirling_table(discount, MAX_TABULATED_CUSTOMERS)
    for bucket_max in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        selected = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        logits = log_stirling.T[1 : bucket_max + 1].take(customers[selected], axis=1)
        logits += np.arange(bucket_max)[:, None] * np.log(rates[selected])
        cumulative_mass = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[selected] += (
            cumulative_mass < random.random(len(selected)) * cumulative_mass[-1]
        ).sum(axis=0)
    untabulated = customers > MAX_TABULATED_CUSTOMERS
    large = np.minimum(customers, rates / discount) > _LARGE_TABLE_COUNT
    for selected, sampler in (
        (untabulated & ~large, crowd_tables),
        (untabulated & large, vast_tables),
    ):
        if selected.any():
            tables[selected] = sampler(
                customers[selected], rates[selected], discount, random
            )
    return tables


def sample_unoccupied_masses(
    count: int, rate: float, discount: float, random: np.random.Generator
) -> np.ndarray:
    """Sample the total mass of the unoccupied tables for each of `count` dishes. Its mean is `rate`.

    The mass follows a stable distribution tilted by exp(-x), so it can be split into a sum of terms that are each small
    enough to sample by rejection from the untilted distribution (Kanter, 1975).
    """
    num_terms = math.ceil(rate / discount)
    masses = np.zeros(count * num_terms)
    pending = np.arange(count * num_terms)
    while len(pending):
        angle = random.uniform(0, np.pi, len(pending))
        exp_sample = random.exponential(size=len(pending))
        stable = np.sin(discount * angle) * (
            np.sin((1 - discount) * angle) / exp_sample
        ) ** (1 / discount - 1)
        masses[pending] = stable * (rate / discount / num_terms / np.sin(angle)) ** (
            1 / discount
        )
        pending = pending[~(masses[pending] <= random.exponential(size=len(pending)))]
    return masses.reshape(count, num_terms).sum(axis=1)
