"""Pivot selection, Voronoi partitioning and an exact similarity join for one region of shingle sets within a task.

Jaccard distance (one minus Jaccard similarity) is a metric. If ``x`` is nearest to pivot ``p``, ``y``
is nearest to pivot ``q`` and the two are within ``radius`` of each other, the triangle inequality
gives ``d(y, p) <= d(y, q) + 2 * radius``. Replicating that boundary window of each cell into the
preceding cells therefore co-locates every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PIVOTS = 16
ROUNDING_TOLERANCE = 1e-9


class ShingleSpace:
    """Shingle sets encoded as bitsets. Each input row needs its full set ``size`` and at least its shared ``shingles``."""

    def __init__(self, table: pa.Table, radius: float):
        self.radius = radius
        self._sizes = table["size"].to_numpy()
        shingle_lists = table["shingles"].combine_chunks()
        _, shingle_ids, doc_freqs = np.unique(
            shingle_lists.flatten(), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = pc.list_parent_indices(shingle_lists).to_numpy()[is_shared]
        columns = np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]]
        words_per_row = np.count_nonzero(doc_freqs > 1) // 64 + 1
        bits = np.zeros(len(table) * words_per_row, np.int64)
        np.add.at(bits, rows * words_per_row + columns // 64, 1 << columns % 64)
        self._bits = bits.view(np.uint64).reshape(len(table), words_per_row)

    def distances(self, source: int, targets: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from row ``source`` to each row in ``targets``.

        Each distance is a single division of two integers, so one exactly at the radius compares equal to it.
        """
        intersection = np.bitwise_count(self._bits[targets] & self._bits[source]).sum(
            axis=1, dtype=np.int64
        )
        union = self._sizes[targets] + self._sizes[source] - intersection
        return np.where(targets == source, 0.0, (union - intersection) / union)

    def choose_pivots(self, candidates: np.ndarray) -> list[int]:
        """Choose pivots by farthest-first traversal, starting from the medoid of the first candidates.

        Stops at ``MAX_PIVOTS``, or when another pivot's boundary window would not exclude any rows.
        """
        sample = candidates[:MAX_PIVOTS]
        pivots = [min(sample, key=lambda row: self.distances(row, sample).sum())]
        min_distances = self.distances(pivots[0], candidates)
        while len(pivots) < MAX_PIVOTS and min_distances.max() > 2 * self.radius:
            pivots.append(candidates[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, self.distances(pivots[-1], candidates)
            )
        return pivots

    def coordinates(self, members: np.ndarray, pivots: list[int]) -> np.ndarray:
        """Return a distance matrix with one row per member and one column per pivot."""
        return np.column_stack([self.distances(pivot, members) for pivot in pivots])

    def cells(self, coordinates: np.ndarray) -> np.ndarray:
        """Return a member-by-pivot mask of the Voronoi cells each member is assigned or replicated to."""
        in_window = (
            coordinates - coordinates.min(axis=1, keepdims=True)
            <= 2 * self.radius + ROUNDING_TOLERANCE
        )
        return in_window & (
            np.arange(coordinates.shape[1]) <= coordinates.argmin(axis=1)[:, None]
        )

    def links(self, every_link: bool) -> Iterator[tuple[int, int, float]]:
        """Yield pairs of rows within the radius, with their distance. The output may contain duplicate pairs.

        If ``every_link`` is false, rows that are already connected are not compared, producing a spanning forest.
        """
        component_ids = np.arange(len(self._sizes))
        regions = [component_ids.copy()]
        while regions:
            members = regions.pop()
            if (component_ids[members] == component_ids[members[0]]).all():
                continue
            coordinates = self.coordinates(members, self.choose_pivots(members))
            cells = self.cells(coordinates)
            if should_split(np.square(cells.sum(axis=0)).sum(), len(members) ** 2):
                regions.extend(members[cell] for cell in cells.T)
                continue
            for next_idx, source in enumerate(members[:-1], 1):
                remaining = members[next_idx:]
                lower_bounds = np.abs(
                    coordinates[next_idx:] - coordinates[next_idx - 1]
                ).max(axis=1)
                targets = remaining[
                    (lower_bounds <= self.radius + ROUNDING_TOLERANCE)
                    & (component_ids[remaining] != component_ids[source])
                ]
                distances = self.distances(source, targets)
                for target, distance in zip(
                    targets[distances <= self.radius],
                    distances[distances <= self.radius],
                ):
                    if component_ids[target] != component_ids[source]:
                        yield source, target, distance
                        if not every_link:
                            component_ids[component_ids == component_ids[target]] = (
                                component_ids[source]
                            )

    def least_connected_rows(self) -> np.ndarray:
        """Return the lowest row index in each row's connected component."""
        component_ids = np.arange(len(self._sizes))
        for source, target, _ in self.links(every_link=False):
            low, high = sorted((component_ids[source], component_ids[target]))
            component_ids[component_ids == high] = low
        return component_ids


def should_split(pairs_in_cells, pairs_in_region):
    """Return whether splitting cuts the pair count, including replicas, by at least 25%. Accepts numbers or columns."""
    return pairs_in_cells <= 0.75 * pairs_in_region
