"""The cube method of balanced sampling (Deville and Tillé, "Efficient balanced sampling", 2004).

In the flight phase, inclusion probabilities follow a random walk that preserves the expected number
of units and their expected total size. Each step decides at least one unit without changing any unit's
overall selection probability. The landing phase then picks the most balanced rounding of the last few units.
"""

import numpy as np

# The balancing constraints: the number of units and their total size.
NUM_CONSTRAINTS = 2

# The landing phase enumerates all roundings of this many units.
LANDING_UNITS = 12

_TOLERANCE = 1e-9


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units that have not yet been selected or rejected."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities forward or backward along its direction until one reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + step[:, None] * directions
    return np.where(np.abs(updated - 0.5) > 0.5 - _TOLERANCE, updated > 0.5, updated)


def run_fast_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Update triples of adjacent units in vectorized steps until at most ``max_undecided`` are undecided."""
    probs = probs.copy()
    while len(undecided := find_undecided_units(probs)) > max(
        max_undecided, NUM_CONSTRAINTS
    ):
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def run_final_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = NUM_CONSTRAINTS,
) -> np.ndarray:
    """Run the random walk until at most ``max_undecided`` units are undecided.

    Each step targets the largest unit and adjusts the others to compensate, so the remaining units are small.
    """
    probs = probs.copy()
    while len(undecided := find_undecided_units(probs)) > max_undecided:
        std_devs = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        constraint_basis, _ = np.linalg.qr(
            np.column_stack([std_devs, std_devs * sizes[undecided]])
        )
        target = rng.normal(scale=1e-4, size=len(undecided))
        target[sizes[undecided].argmax()] = 1
        direction = std_devs * (
            target - constraint_basis @ (constraint_basis.T @ target)
        )
        probs[undecided] = _random_walk_step(
            probs[undecided][None], direction[None], rng
        )[0]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round undecided units to best match the expected total size, staying within two of the expected count."""
    probs, undecided = probs.copy(), find_undecided_units(probs)
    roundings = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    residuals = roundings - probs[undecided]
    size_errors = np.where(
        np.abs(residuals.sum(axis=1)) < NUM_CONSTRAINTS,
        np.abs(residuals @ sizes[undecided]),
        np.inf,
    )
    probs[undecided] = roundings[size_errors.argmin()]
    return probs
