"""Learned partitioning of a vector space from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions, and a small network is trained to
predict which partitions contain a given vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from opstally.llm.optimizing import Adam
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SIMILARITY_BATCH_SIZE = 1 << 21
_SMOOTHING_STEPS = 40
_REFINEMENT_PASSES = 12
_MAX_IMBALANCE = 1.05


@dataclass(frozen=True)
class Router:
    """Maps normalized vectors to partitions using one hidden layer and a linear skip connection."""

    direct: np.ndarray
    into_hidden: np.ndarray
    from_hidden: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self.forward(normalize_vectors(vectors))[1].argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self.forward(normalize_vectors(vectors))[1], axis=1, kind="stable"
        )

    def forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits for unit vectors."""
        hidden = np.maximum(points @ self.into_hidden, 0)
        return hidden, points @ self.direct + hidden @ self.from_hidden + self.bias


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, avoiding overflow and underflow at extreme magnitudes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def fit_router(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, seed: int
) -> Router:
    """Partition the k-NN ``graph`` of the unit vectors ``points`` and train a router on it."""
    rng = np.random.default_rng(seed)
    labels = balanced_partition(graph, num_partitions, rng)
    return _train_classifier(points, labels[graph], num_partitions, rng)


def nearest_points(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest points, which may include the query."""
    indices = np.empty((len(queries), k), np.int64)
    batch_size = _SIMILARITY_BATCH_SIZE // len(points) + 1
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        indices[rows] = np.argpartition(queries[rows] @ points.T, -k, axis=1)[:, -k:]
    return indices


def balanced_partition(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, with a small edge cut and at most 5% size imbalance."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    edges = np.stack([np.append(src, dst), np.append(dst, src)])
    edges = edges[:, edges[0] != edges[1]]
    return _refine_partition(
        _spectral_bisect(len(graph), edges, num_partitions, rng),
        edges,
        num_partitions,
        rng,
    )


def _spectral_bisect(
    num_nodes: int, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect recursively, approximating the Fiedler vector by smoothing noise along the edges."""
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return labels
    signal = rng.normal(size=num_nodes)
    degree = np.bincount(edges[0], minlength=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + np.bincount(edges[0], signal[edges[1]], num_nodes)) / (
            degree + 1
        )
        signal -= signal.mean()
    half = num_partitions // 2
    is_lower = np.argsort(np.argsort(signal)) < num_nodes * half // num_partitions
    for mask, label_offset, count in (is_lower, 0, half), (
        ~is_lower,
        half,
        num_partitions - half,
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _spectral_bisect(
            mask.sum(), subgraph_edges, count, rng
        )
    return labels


def _refine_partition(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Greedily move nodes to the partition with most of their neighbours, subject to capacity."""
    capacity = np.ceil(_MAX_IMBALANCE * len(labels) / num_partitions)
    for _ in range(_REFINEMENT_PASSES):
        targets, gain = _find_best_moves(labels, edges, num_partitions)
        sizes = np.bincount(labels, minlength=num_partitions)
        # Only a random half of the nodes may move per pass, to stop neighbours from oscillating.
        gain *= rng.integers(2, size=len(labels))
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            if sizes[targets[node]] < capacity:
                sizes[labels[node]] -= 1
                sizes[targets[node]] += 1
                labels[node] = targets[node]
    return labels


def _find_best_moves(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partition with most of each node's neighbours and the gain from moving there."""
    pair_keys, edge_counts = np.unique(
        edges[0] * num_partitions + labels[edges[1]], return_counts=True
    )
    node, partition = np.divmod(pair_keys, num_partitions)
    best = np.lexsort((-edge_counts, node))[np.diff(node, prepend=-1) > 0]
    targets = labels.copy()
    gain = np.zeros_like(labels)
    is_current = partition == labels[node]
    targets[node[best]], gain[node[best]] = partition[best], edge_counts[best]
    gain[node[is_current]] -= edge_counts[is_current]
    return targets, gain


def _train_classifier(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
    hidden_units: int = 32,
    epochs: int = 25,
    min_steps: int = 400,
    batch_size: int = 512,
) -> Router:
    """Minimize cross-entropy against the distribution of a point's neighbours over partitions."""
    dim = points.shape[1]
    steps = max(min_steps, epochs * len(points) // batch_size)
    router = Router(
        direct=np.zeros((dim, num_partitions), np.float32),
        into_hidden=rng.normal(size=(dim, hidden_units)).astype(np.float32),
        from_hidden=np.zeros((hidden_units, num_partitions), np.float32),
        bias=np.zeros(num_partitions, np.float32),
    )
    optimizer = Adam(vars(router), rate=0.05, steps=steps)
    for _ in range(steps):
        batch = rng.integers(len(points), size=batch_size)
        hidden, logits = router.forward(points[batch])
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        flat_indices = (
            np.arange(batch_size)[:, None] * num_partitions + neighbour_labels[batch]
        )
        soft_labels = (
            np.bincount(flat_indices.ravel(), minlength=error.size)
            / flat_indices.shape[1]
        )
        error -= soft_labels.reshape(error.shape)
        optimizer.step(
            direct=points[batch].T @ error,
            into_hidden=points[batch].T @ (error @ router.from_hidden.T * (hidden > 0)),
            from_hidden=hidden.T @ error,
            bias=error.sum(axis=0),
        )
    return router
