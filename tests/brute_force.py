"""Brute-force (dense, quadratic) reference implementations for tables that fit in memory."""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq

WHITESPACE = " \t\n\x0b\f\r"


def rows(data_dir: str, table: str = "posts") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def clean(caption: str) -> str:
    valid_chars = [
        c for c in caption if c in WHITESPACE or (c.isascii() and c.isalpha())
    ]
    return "".join(valid_chars).lower().strip(WHITESPACE)


def words(caption: str) -> list[str]:
    return [
        word for part in clean(caption).split(" ") if (word := part.strip(WHITESPACE))
    ]


def tokens(caption: str) -> list[str]:
    parts = re.split(f"[{WHITESPACE}]", caption.lower())
    while parts and not parts[-1]:
        parts.pop()
    return parts


def filter_captioned_posts(posts: Iterable[dict]) -> list[dict]:
    return list(
        {p["id"]: p for p in posts if (p["desc_image"] or "").strip(" ")}.values()
    )


def count_matrix(documents: Iterable[list[str]], terms: list[str]) -> np.ndarray:
    counts = [Counter(document) for document in documents]
    term_index = {term: index for index, term in enumerate(terms)}
    matrix = np.zeros((len(counts), len(terms)))
    for row, term_counts in zip(matrix, counts):
        for term in term_counts.keys() & term_index.keys():
            row[term_index[term]] = term_counts[term]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


class Sample:
    """A dataset's sampled posts, with their vocabulary and term count vectors."""

    def __init__(self, data_dir: str):
        posts = rows(data_dir)
        caption_counts = Counter(
            p["username"] for p in posts if p["desc_image"] is not None
        )
        self.posts = filter_captioned_posts(
            p
            for p in posts
            if p["username"] is not None and caption_counts[p["username"]] >= 25
        )
        self.words = [words(post["desc_image"]) for post in self.posts]
        self.terms = sorted(
            {
                term
                for post_words in self.words
                for word in post_words
                for term in tokens(word)
            }
        )
        self.vectors = self.vectorize(self.posts)

    def vectorize(self, posts: list[dict]) -> np.ndarray:
        return count_matrix((tokens(post["desc_image"]) for post in posts), self.terms)

    def column(self, result: Iterable, name: str) -> np.ndarray:
        """Return a result column in post order, asserting that each post appears exactly once."""
        result = list(result)
        assert sorted(row["id"] for row in result) == sorted(
            post["id"] for post in self.posts
        )
        by_id = {row["id"]: row[name] for row in result}
        return np.array([by_id[post["id"]] for post in self.posts])

    def centers(
        self, table: Iterable, key: str = "cluster"
    ) -> tuple[list[int], np.ndarray]:
        """Convert (cluster, term, weight) rows to cluster IDs and a dense matrix of centers."""
        table = list(table)
        clusters = sorted({row[key] for row in table})
        weights = {(row[key], row["term"]): row["weight"] for row in table}
        matrix = [
            [weights.get((c, term), 0.0) for term in self.terms] for c in clusters
        ]
        return clusters, np.array(matrix)

    def users(self) -> tuple[list[str], np.ndarray]:
        """Return the usernames and their L2-normalized term count vectors."""
        usernames = sorted({post["username"] for post in self.posts})
        author_mask = np.array(
            [[post["username"] == name for post in self.posts] for name in usernames]
        )
        return usernames, normalize_rows(author_mask @ self.vectors)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.vecdot(points, points)[:, None] + (others**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ others.T, 0)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    sq_distances = squared_distances(points, centers)
    return np.argmax(
        sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-9, axis=1
    )


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = np.unique(labels)[:, None] == labels
    return membership @ points / membership.sum(axis=1, keepdims=True)


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = squared_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    peer_counts = membership @ sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(peer_counts, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.mean(
        (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
        * (peer_counts > 0)
    )


def run_lloyd(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, last labels and iteration count."""
    for iteration in range(1, 21):
        labels = nearest(points, centers)
        new_centers = centers.copy()
        new_centers[np.unique(labels)] = means(points, labels)
        shift = np.linalg.norm(new_centers - centers, axis=1).max()
        centers = new_centers
        if shift <= 1e-4:
            break
    return centers, labels, iteration


def kmeans_errors(points: np.ndarray, k: int) -> list[float]:
    """Return the sum of squared errors for each of ten k-means++ runs."""
    return [squared_error(points, labels) for labels in kmeans_runs(points, k)]


def median_silhouette(points: np.ndarray, k: int) -> float:
    """Return the median silhouette score of ten k-means++ runs."""
    return np.median([silhouette(points, labels) for labels in kmeans_runs(points, k)])


def kmeans_runs(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the labels from each of ten k-means++ runs."""
    points = points[:, points.any(axis=0)]
    rng, runs = np.random.default_rng(0), []
    for _ in range(10):
        center_indices = [rng.integers(len(points))]
        while (
            len(center_indices) < k
            and (
                weights := squared_distances(points, points[center_indices]).min(axis=1)
            ).any()
        ):
            center_indices.append(rng.choice(len(points), p=weights / weights.sum()))
        runs.append(run_lloyd(points, points[center_indices])[1])
    return runs


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int = 8) -> None:
    """Assert that the labels are a converged k-means solution not far worse than the best of ten runs."""
    assert set(labels) <= set(range(k))
    assert len({(p.tobytes(), label) for p, label in zip(points, labels)}) == len(
        {p.tobytes() for p in points}
    )
    baseline_sse = squared_error(points, np.zeros(len(points)))
    sse = squared_error(points, labels)
    best_sse = min(kmeans_errors(points, k))
    assert baseline_sse - sse >= 0.4 * (baseline_sse - best_sse) - 1e-9
    assert (
        squared_distances(points, means(points, labels)).min(axis=1).sum()
        >= 0.995 * sse - 1e-9
    )
