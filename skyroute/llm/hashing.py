"""64-bit hashes: of whole numpy arrays, and as a way to sample rows."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def hash_share(wanted: int, rows: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of ``rows`` rows lie, with some to spare.

    Filtering by it first keeps tasks from each sending ``wanted`` rows to the driver.
    """
    spare = wanted + 6 * int(wanted ** 0.5) + 20
    return (1 << 63) - 1 if spare >= rows else (spare << 64) // rows - (1 << 63)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
