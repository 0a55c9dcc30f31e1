"""A hierarchical k-means tree, small enough to broadcast to every task (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
_RADIUS_SCALE = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as arrays. Node 0 is the root; leaves have an empty range of children.

    ``reach`` is each node's radius: an estimate of how much its best leaf outscores its own
    centroid for a unit-length query. It makes nodes at different depths comparable in one
    priority queue.
    """

    centres: np.ndarray
    children: list[range]
    reach: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaves: int, branching: int, seed: int = 0
    ) -> "KMeansTree":
        """Split nodes until each leaf is within the target size or holds only duplicate vectors."""
        rng = np.random.default_rng(seed)
        max_leaf_size = math.ceil(len(sample) / leaves)
        centroids = [sample.mean(axis=0)]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(members):
            row_indices, first_child = members[len(children)], len(members)
            num_clusters = min(branching, math.ceil(len(row_indices) / max_leaf_size))
            clusters = (
                _k_means(sample[row_indices], num_clusters, rng)
                if num_clusters > 1
                else []
            )
            if len(clusters) > 1:
                centroids += [centroid for centroid, _ in clusters]
                members += [row_indices[mask] for _, mask in clusters]
            children.append(range(first_child, len(members)))
        return cls(
            np.array(centroids), children, _compute_radii(np.array(centroids), children)
        )

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a tree with the given leaves expanded into subtrees, keeping existing node ids."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            shifted_children = [
                range(child_ids.start + offset, child_ids.stop + offset)
                for child_ids in subtree.children
            ]
            children[leaf] = shifted_children[0]
            children += shifted_children[1:]
            centroids.append(subtree.centres[1:])
        all_centroids = np.concatenate(centroids)
        return KMeansTree(
            all_centroids, children, _compute_radii(all_centroids, children)
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            leaves[row_indices] = node
            if (child_ids := self.children[node]) and len(row_indices):
                assignments = _nearest_centroid(
                    vectors[row_indices], self.centres[child_ids]
                )
                stack += [
                    (child, row_indices[assignments == i])
                    for i, child in enumerate(child_ids)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritised by estimated inner product."""
        norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query + norm * self.reach[child_slice]
                )
                for score, child in zip(scores.tolist(), child_ids):
                    heapq.heappush(queue, (-score, child))
            else:
                yield node


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the centroid and membership mask of each non-empty cluster."""
    _, distinct_indices = np.unique(
        (vectors * rng.normal(size=vectors.shape[1])).sum(axis=1), True
    )
    centroids = vectors[rng.permutation(distinct_indices)[:num_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroid(vectors, centroids)
        masks = np.unique(assignments)[:, None] == assignments
        centroids = masks @ vectors / masks.sum(axis=1, keepdims=True)
    return list(zip(centroids, masks))


def _compute_radii(centroids: np.ndarray, children: list[range]) -> np.ndarray:
    leaves_by_node: dict[int, list[int]] = {}
    radii = np.zeros(len(centroids))
    for node in reversed(range(len(centroids))):
        leaves_by_node[node] = [
            leaf for child in children[node] for leaf in leaves_by_node.pop(child)
        ] or [node]
        radii[node] = _RADIUS_SCALE * np.sqrt(
            np.mean((centroids[leaves_by_node[node]] - centroids[node]) ** 2)
        )
    return radii
