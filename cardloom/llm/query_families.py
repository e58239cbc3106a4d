"""Clustering of queries that share frequent terms, such as queries in the same language.

Each cluster (family) has its own common terms and skips documents that contain few of them.
Clustering only affects search performance, never the results.
"""

import numpy as np

MAX_CLUSTERING_TERMS = 512
MIN_CLUSTER_SIZE = 200
# A split is rejected if the cosine similarity of the two centroids is at least this value.
SIMILARITY_THRESHOLD = 0.5

_POWER_ITERATIONS = 20


def families(query_indices: np.ndarray, term_ids: np.ndarray) -> list[np.ndarray]:
    """Cluster queries from (query index, term id) pairs and return each cluster's query indices."""
    term_counts = np.bincount(term_ids)
    ranks = np.argsort(np.argsort(-term_counts, kind="stable")).take(term_ids)
    is_frequent = ranks < MAX_CLUSTERING_TERMS
    vectors = np.zeros((query_indices.max() + 1, MAX_CLUSTERING_TERMS), np.float32)
    vectors[query_indices[is_frequent], ranks[is_frequent]] = 1
    vectors /= np.sqrt(np.maximum(vectors.sum(axis=1, keepdims=True), 1))

    clusters, pending = [], [np.arange(len(vectors))]
    while pending:
        members = pending.pop()
        if (split_mask := _bisect_by_principal_component(vectors[members])) is None:
            clusters.append(members)
        else:
            pending += members[split_mask], members[~split_mask]
    return clusters


def _bisect_by_principal_component(vectors: np.ndarray) -> np.ndarray | None:
    """Return a mask that splits the vectors along their first principal component.

    Return None if either part is too small or the two parts are too similar.
    """
    centred = vectors - vectors.mean(axis=0)
    direction = np.random.default_rng(0).standard_normal(vectors.shape[1], np.float32)
    for _ in range(_POWER_ITERATIONS):
        direction = centred @ direction @ centred
        direction /= np.linalg.norm(direction) or 1
    split_mask = centred @ direction > 0
    if min(split_mask.sum(), (~split_mask).sum()) < MIN_CLUSTER_SIZE:
        return None
    centroid_a = vectors[split_mask].mean(axis=0)
    centroid_b = vectors[~split_mask].mean(axis=0)
    return (
        split_mask
        if centroid_a @ centroid_b
        < SIMILARITY_THRESHOLD * np.linalg.norm(centroid_a) * np.linalg.norm(centroid_b)
        else None
    )
