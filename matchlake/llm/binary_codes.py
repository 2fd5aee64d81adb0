"""Binary quantization of randomly rotated unit vectors, with error bounds (Gao and Long, 2024).

A vector's code holds the signs of its rotated components, interpreted as a unit vector. Its
*correction factor* is the inner product of the code and the rotated vector. Dividing a code's inner
product with any other vector by this factor gives an unbiased estimate of the true inner product.
"""

from functools import lru_cache

import numpy as np

SEED = 42

# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


@lru_cache(maxsize=8)
def rotation(width: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix, seeded to be identical in every process."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def encode(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed code and the correction factor of each unit vector."""
    width = unit_vectors.shape[1]
    rotated = unit_vectors @ rotation(width)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(
        width
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    """Estimate cosine similarities, with one row per code and one column per unit vector."""
    width = unit_vectors.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=width) - 1
    corrected = signs / (factors[:, None] * np.sqrt(width))
    return (
        corrected.astype(np.float32)
        @ (unit_vectors @ rotation(width)).astype(np.float32).T
    )


def compute_error_bounds(
    factors: np.ndarray, width: int, threshold: float, sigmas: float
) -> np.ndarray:
    """Bound the underestimation error for pairs with cosine similarity of at least ``threshold``.

    Take the components of the code and of the other vector that are orthogonal to the encoded
    vector. The error is the product of their norms times the cosine of a random angle in
    ``width - 1`` dimensions. That cosine is assumed to be at most ``sigmas`` standard deviations,
    which is guaranteed when ``sigmas ** 2 >= width - 1``.
    """
    max_errors = np.sqrt((1 / factors**2 - 1).clip(min=0) * (1 - threshold**2))
    return (
        max_errors * min(1.0, sigmas / np.sqrt(max(1, width - 1))) + _ROUNDING_TOLERANCE
    )
