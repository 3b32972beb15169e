"""One-bit codes of vectors, and bounds on inner products that hold with certainty.

A vector is taken relative to a centre, brought to unit length and rotated; its
code keeps one sign per component. Beside the code stands its alignment, the
inner product of the unit vector with the vector that the signs describe. With
both, a query's product splits into a part along the code, which counting bits
gives, and a rest, which Cauchy and Schwarz bound.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PLANES = 6                     # bits of a query's components


class Codes(NamedTuple):
    bits: np.ndarray           # a row of 64-bit words per vector
    alignment: np.ndarray
    length: np.ndarray         # of the vector relative to the centre


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of zeros and ones as 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


class BitCoder:
    def __init__(self, centre: np.ndarray):
        self.centre = centre
        n = len(centre)
        self.rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((n, n)))[0]

    def encode(self, vectors: np.ndarray) -> Codes:
        moved = vectors - self.centre
        length = np.sqrt((moved ** 2).sum(axis=1))
        turned = moved / np.where(length > 0, length, 1)[:, None] @ self.rotation
        return Codes(_words((turned > 0).astype(np.uint8)), np.abs(turned).sum(axis=1) / np.sqrt(len(self.centre)), length)

    def bounds(self, query: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that ``query`` can have with each coded vector."""
        n = len(query)
        turned = query @ self.rotation
        # The query's components as whole numbers of ``step`` above the lowest, one bit plane after the other.
        low, step = turned.min(), max(np.ptp(turned) / (2 ** PLANES - 1), 1e-300)
        level = np.rint((turned - low) / step).astype(np.uint8)
        error = turned - low - step * level
        planes = _words(((level[None, :] >> np.arange(PLANES, dtype=np.uint8)[:, None]) & 1).astype(np.uint8))
        ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
        common = sum((np.bitwise_count(codes.bits & plane).sum(axis=1, dtype=np.int64) << k) for k, plane in enumerate(planes))
        along = (2 * (low * ones + step * common) - turned.sum()) / np.sqrt(n)
        slack = 2 * max(error[error > 0].sum(), -error[error < 0].sum()) / np.sqrt(n)

        across = np.sqrt(np.maximum((turned ** 2).sum() - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
        rest = np.sqrt(np.maximum(1 - codes.alignment ** 2, 0)) * across + codes.alignment * slack
        middle = query @ self.centre + codes.length * codes.alignment * along
        reach = codes.length * rest
        reach += 1e-9 * (np.abs(middle) + reach + np.sqrt((query ** 2).sum() * (self.centre ** 2).sum())) + 1e-9      # rounding
        return middle - reach, middle + reach
