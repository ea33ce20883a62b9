"""Binary quantization for unbiased cosine similarity estimates with error bounds.

A unit vector ``x`` is randomly rotated and quantized to its sign bits. The cosine between the sign
vector and the rotated ``x`` is stored as a correction factor. Inverting the rotation and dividing
by that factor reconstructs ``x`` plus an error of known norm whose direction is uniformly random
and orthogonal to ``x`` (RaBitQ; Gao and Long, 2024).

Each vector gets two codes from independent rotations. The first code of one vector and the second
code of another have independent errors, so the dot product of their reconstructions is unbiased
and neither original vector is needed.
"""

from __future__ import annotations

import math

import numpy as np

# Low-dimensional vectors are padded before rotation, since more bits reduce the estimation error.
_MIN_BITS = 256


class RotationCodec:
    """Quantizes fixed-dimension vectors using two random rotations determined by ``seed``."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(_MIN_BITS, 8 * math.ceil(dimensions / 8))
        gaussian = np.random.default_rng(seed).standard_normal(
            (2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = np.float32(q * np.sign(np.diagonal(r, 0, 1, 2))[:, None])

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both bit-packed codes and their correction factors for each unit vector."""
        rotated = np.stack(
            [np.float32(unit_vectors) @ rotation.T for rotation in self._rotations],
            axis=1,
        )
        codes = np.packbits(rotated > 0, axis=2).reshape(
            len(unit_vectors), 2 * self.bits // 8
        )
        return codes, np.abs(rotated).sum(axis=2) / math.sqrt(self.bits)

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased vector estimates from code 0 or 1, and their squared error norms."""
        signs = (
            2 * np.float32(np.unpackbits(np.hsplit(codes, 2)[code_index], axis=1)) - 1
        )
        factor = factors[:, code_index]
        estimates = (
            signs
            @ self._rotations[code_index]
            / (factor[:, None] * math.sqrt(self.bits))
        )
        return estimates, np.maximum(1 / factor**2 - 1, 0)

    def margin(
        self,
        left_error: np.ndarray,
        right_error: np.ndarray,
        cosine: float,
        miss_rate: float,
    ) -> np.ndarray:
        """Bound how far below ``cosine`` the estimate for a matching pair can fall.

        The bound fails with probability at most ``miss_rate``. The dot product of each error with
        the other vector gives the Gaussian terms. The dot product of the two errors has a heavier
        tail, which the second term of Bernstein's inequality accounts for.
        """
        dof = self.bits - 1
        neg_log_miss_rate = -math.log(miss_rate)
        error_product = left_error * right_error
        variance = (1 - cosine**2) * (
            left_error + right_error
        ) + error_product * self.dimensions / dof
        return (
            np.sqrt(2 * neg_log_miss_rate * variance / dof)
            + neg_log_miss_rate * np.sqrt(error_product) / dof
        )


def required_band_count(band_bits: int, cosine: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to find pairs at ``cosine`` within ``miss_rate``."""
    bit_mismatch_prob = math.acos(cosine) / math.pi
    # All bands sample the same bits, so allow for pairs with an above-average Hamming distance.
    bit_mismatch_prob += math.sqrt(
        bit_mismatch_prob * (1 - bit_mismatch_prob) / (2 * _MIN_BITS)
    )
    band_miss_prob = 1 - (1 - bit_mismatch_prob) ** band_bits
    return (
        math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
        if band_miss_prob > 0
        else 1
    )


def compute_band_keys(
    codes: np.ndarray, band_bits: int, num_bands: int, seed: int
) -> np.ndarray:
    """Pack each code's sampled bits into an integer key for each of the first ``num_bands`` bands."""
    keys = np.zeros((num_bands, len(codes)), np.int64)
    for band in range(num_bands):
        bit_indices = np.random.default_rng([seed, band]).choice(
            8 * codes.shape[1], band_bits, False
        )
        keys[band] = ((codes[:, bit_indices >> 3] >> (bit_indices & 7)) & 1) @ (
            1 << np.arange(band_bits)
        )
    return keys
