"""Cross-polytope LSH, based on Andoni et al., "Practical and optimal LSH for angular distance" (2015)."""

import numpy as np

_ROTATION_STEPS = 3
_MIN_WIDTH = 16


class CrossPolytopeHash:
    """Hashes a unit vector to one of ``2 ** bits`` buckets in each of several hash tables.

    Each table rotates the vector and selects the nearest signed axis. This is repeated with a new rotation until
    there are enough hash bits; the last rotation may use fewer axes.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 0):
        self.dimension = dimension
        self.tables = tables
        self.bits = bits
        padded_dim = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        n_full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        self.axes = [padded_dim] * n_full_hashes + [1 << remaining_bits >> 1] * (
            remaining_bits > 0
        )
        shape = (tables, len(self.axes), _ROTATION_STEPS, padded_dim, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket ID in the given hash table."""
        buckets = np.zeros(len(unit_vectors), np.int64)
        for projections in self._nearness(unit_vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets by summed axis projection, including its own bucket."""
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for projections in self._nearness(unit_vectors, table):
            axes = np.argsort(-projections, axis=1, kind="stable")
            # The i-th best prefix with the j-th best axis is dominated by i * j - 1 other pairs.
            prefix, axis = np.nonzero(
                np.outer(1 + np.arange(scores.shape[1]), 1 + np.arange(axes.shape[1]))
                <= n_probes
            )
            scores = scores[:, prefix] + np.take_along_axis(
                projections, axes[:, axis], axis=1
            )
            buckets = buckets[:, prefix] * axes.shape[1] + axes[:, axis]
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            scores = np.take_along_axis(scores, top_idx, axis=1)
            buckets = np.take_along_axis(buckets, top_idx, axis=1)
        return buckets

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Project the vectors onto every signed axis, returning one matrix per rotation of the table."""
        projections = []
        for n_axes, steps in zip(self.axes, self.signs[table], strict=True):
            rotated = np.zeros((steps.shape[1], len(unit_vectors)), np.float32)
            rotated[: self.dimension] = unit_vectors.T
            for signs in steps:
                rotated = hadamard_transform(rotated * signs)
            projections.append(np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T)
        return projections


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The row count must be a power of two."""
    n_rows = len(matrix)
    for stage in range(n_rows.bit_length() - 1):
        upper, lower = matrix.reshape(1 << stage, 2, -1).swapaxes(0, 1)
        matrix = np.stack([upper + lower, upper - lower], axis=1)
    return matrix.reshape(n_rows, -1) / n_rows**0.5
