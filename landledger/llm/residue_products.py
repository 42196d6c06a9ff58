"""Exact integer matrix multiplication on floating-point hardware, using a residue number system.

BLAS only multiplies floats, which introduces rounding error. Residues modulo a prime below 256 are
small enough that a thousand of their products sum exactly in float32. One matrix product per prime
therefore gives the residues of every score, and the Chinese remainder theorem reconstructs the
score (Garner, 1959). Residues are centred on zero, so negative scores need no special handling.
"""

from collections.abc import Sequence
from math import prod

import numpy as np

# The largest primes below 256. Their residues uniquely identify any 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# A sum of this many residue products stays below 2 ** 24, the limit for exact float32 integers.
EXACT_TERMS = 1024

# Safety margin for rounding error in bounds computed in floating point.
BOUND_MARGIN = 1 + 1e-9


class ResidueMatrix:
    """An integer matrix stored as one float32 residue matrix per prime."""

    def __init__(self, residues: np.ndarray, primes: Sequence[int]) -> None:
        self.residues = residues
        self.primes = primes

    @classmethod
    def of(cls, matrix: np.ndarray, primes: Sequence[int]) -> "ResidueMatrix":
        """Encode a matrix of integers or integer-valued floats of any magnitude."""
        residues = np.empty((len(primes), *matrix.shape), np.float32)
        for channel, prime in zip(residues, primes):
            channel[:] = _centred_residues(
                np.fmod(matrix, prime).astype(np.int32), prime
            )
        return cls(residues, primes)

    def __getitem__(self, rows: slice) -> "ResidueMatrix":
        return ResidueMatrix(self.residues[:, rows], self.primes)

    def inner_products(self, other: "ResidueMatrix") -> np.ndarray:
        """Return the exact int64 inner product of each row with each row of ``other``."""
        channels = zip(self.residues, other.residues, self.primes)
        return _reconstruct_from_residues(
            [_product_modulo(*channel) for channel in channels], self.primes
        )


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest primes that represent every inner product, falling back to all primes."""
    required_range = 2 * _inner_product_bound(left, right)
    return next(
        (
            PRIMES[:n]
            for n in range(1, len(PRIMES))
            if prod(PRIMES[:n]) > required_range
        ),
        PRIMES,
    )


def may_overflow(left: np.ndarray, right: np.ndarray) -> bool:
    """Check whether the inner product of any pair of rows could overflow int64."""
    return _inner_product_bound(left, right) >= 2**63


def overflow_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Flag row pairs whose inner product of absolute values reaches 2 ** 63."""
    return np.abs(left) @ np.abs(right).T * BOUND_MARGIN >= 2**63


def _inner_product_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Cauchy-Schwarz bound on inner products: the product of the largest row norms."""
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ]
    return float(max_norms[0] * max_norms[1]) * BOUND_MARGIN


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    residues = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, left.shape[1], EXACT_TERMS):
        terms = slice(start, start + EXACT_TERMS)
        residues = _centred_residues(
            residues + (left[:, terms] @ right[:, terms].T).astype(np.int32), prime
        )
    return residues


def _reconstruct_from_residues(
    residues: Sequence[np.ndarray], primes: Sequence[int]
) -> np.ndarray:
    """Compute signed mixed-radix digits (Garner's algorithm) and combine them by Horner's rule."""
    digits = []
    for digit, prime in zip(residues, primes):
        for lower_digit, lower_prime in zip(digits, primes):
            digit = _centred_residues(
                (digit - lower_digit) * pow(lower_prime, -1, prime), prime
            )
        digits.append(digit)
    values = digits.pop().astype(np.int64)
    for digit, prime in reversed(list(zip(digits, primes))):
        values *= prime
        values += digit
    return values


def _centred_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return residues centred on zero. Division by a constant is vectorised, while ``%`` is not."""
    return values - (values + prime // 2) // prime * prime
