"""Vectorized, deterministic pseudorandom hashing for NumPy arrays."""

import numpy as np

# The SplitMix64 finaliser multipliers, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is a bijection."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed
