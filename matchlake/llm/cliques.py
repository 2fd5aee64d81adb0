"""Large cliques of near-duplicate vectors, whose links can be counted without enumerating pairs.

By the triangle inequality, two vectors within half the threshold angle of the same centre are
guaranteed to be linked. The choice of centres affects only performance, not correctness.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from matchlake.llm.vectors import to_padded_matrix, norms

MAX_CENTRES = 64

# Excludes vectors on the boundary, where rounding error could change whether a pair is linked.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit ``centres`` keyed by vector width, and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    least_cosine: float

    @classmethod
    def of(cls, sample: pa.Table, threshold: float, size_cutoff: float) -> Self:
        """Fit centres to neighbourhoods larger than ``size_cutoff`` in a sample.

        ``sample`` must have the columns ``width`` and ``embedding``.
        """
        widths, centres = sample["width"].to_numpy(), {}
        for width in np.unique(widths).tolist():
            vectors = to_padded_matrix(sample["embedding"].filter(widths == width))
            centres[width] = _find_centres(
                vectors / norms(vectors)[:, None], threshold, size_cutoff
            )
        return cls(centres, math.cos(math.acos(threshold) / 2) + _MARGIN)

    def numbers(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based id of each unit vector's first matching clique, or 0 if none."""
        centres = self.centres.get(unit_vectors.shape[1], unit_vectors[:0])
        is_member = unit_vectors @ centres.T >= self.least_cosine
        return np.insert(is_member, 0, False, axis=1).argmax(axis=1)


def _find_centres(
    unit_vectors: np.ndarray, threshold: float, size_cutoff: float
) -> np.ndarray:
    """Return the normalized centroids of the largest neighbourhoods, largest first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = [unit_vectors[:0]]
    for _ in range(MAX_CENTRES):
        members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        if len(members) <= size_cutoff:
            break
        centroid = unit_vectors[members].mean(axis=0, keepdims=True)
        centres.append(centroid / norms(centroid))
        adjacency[:, members] = False
    return np.concatenate(centres)
