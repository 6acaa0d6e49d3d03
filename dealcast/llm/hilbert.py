"""Randomly shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

AXIS_BITS = 8

# Grid width per axis in standard deviations, and the maximum shift as a fraction of that width.
GRID_DEVIATIONS = 10
MAX_SHIFT = 0.1

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
NORMAL_MAD_FACTOR = 0.6745


def hilbert_keys(cells: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Return each grid cell's Hilbert index as a row of big-endian bytes (Skilling 2004)."""
    axes = cells.T.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8(2**level - 1)
        for axis in axes:
            # Invert the first axis's low bits if this axis's bit is set; otherwise swap the low
            # bits of the two axes.
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class HilbertProjection:
    """An affine map from vectors to the unit cube on which the Hilbert curve is defined."""

    projection: np.ndarray
    offset: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key, clipping those outside the cube to the nearest cell."""
        unit_coords = np.nan_to_num(vectors @ self.projection + self.offset).clip(0, 1)
        return hilbert_keys(np.minimum(unit_coords * 2**AXIS_BITS, 2**AXIS_BITS - 1))


def sample_projections(
    sample: np.ndarray, n_curves: int, n_axes: int, seed: int
) -> list[HilbertProjection]:
    """Fit a random orthogonal projection and shift for each curve to a sample of vectors.

    Centre and scale are estimated with medians, so a few large-norm outliers do not collapse the
    remaining vectors into one cell.
    """
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    centred = sample - centre
    n_axes = min(n_axes, len(centre))
    directions = _sample_variance_weighted_directions(centred, n_curves * n_axes, rng)
    curves = []
    for curve_idx in range(n_curves):
        axes, _ = np.linalg.qr(directions[:, curve_idx::n_curves])
        robust_std = np.median(np.abs(centred @ axes), axis=0).max() / NORMAL_MAD_FACTOR
        projection = axes / (GRID_DEVIATIONS * robust_std or 1.0)
        shift = rng.uniform(-MAX_SHIFT, MAX_SHIFT, n_axes)
        curves.append(HilbertProjection(projection, 0.5 + shift - centre @ projection))
    return curves


def _sample_variance_weighted_directions(
    centred: np.ndarray, n_directions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return random directions, as columns, biased towards the directions of highest variance.

    Splitting along such a direction separates fewer neighbours. Random orthogonal vectors go
    through one step of power iteration (Halko et al. 2011); more steps would make all curves
    similar. Points are normalized first so that none dominates.
    """
    n_dims = centred.shape[1]
    gaussian_matrices = rng.normal(
        size=(math.ceil(n_directions / n_dims), n_dims, min(n_dims, n_directions))
    )
    directions = np.hstack(np.linalg.qr(gaussian_matrices).Q)[:, :n_directions]
    magnitudes = np.abs(centred).mean(axis=1, keepdims=True)
    normalized = centred / np.where(magnitudes > 0, magnitudes, 1.0)
    return normalized.T @ (normalized @ directions)
