"""Executor-side NumPy operations on Arrow batches of sparse vectors."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Squared distances within this tolerance of the minimum are ties, broken by lowest center index.
TIE_TOLERANCE = 1e-9

# Number of elements per stripe, a chunk of a partial sum that is shuffled as one row.
STRIPE_CELLS = 16_384

# Maximum number of dimensions densified at once when multiplying two batches of vectors.
MAX_DENSE_DIMENSIONS = 2_048

# Features present in at most this many vectors of a batch are cheaper to multiply in sparse form.
RARE_FEATURE_THRESHOLD = 16

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 2_654_435_761

_STRIPE_SCHEMA = pa.schema(
    {"stripe": pa.int32(), "length": pa.int32(), "sums": pa.binary()}
)


class SparseRows:
    """A batch of sparse vectors in COO format: parallel row, dimension and value arrays."""

    def __init__(self, indices: pa.Array, values: pa.Array):
        self.count = len(indices)
        self.rows = np.repeat(
            np.arange(self.count), pc.list_value_length(indices).to_numpy()
        )
        self.dimensions = pc.list_flatten(indices).to_numpy().astype(np.intp)
        self.values = pc.list_flatten(values).to_numpy()
        self.norms = np.bincount(self.rows, self.values**2, self.count)

    @classmethod
    def of(cls, points: pa.RecordBatch | pa.Table) -> "SparseRows":
        """Build a batch from the ``indices`` and ``values`` columns."""
        return cls(points["indices"], points["values"])

    def dense_row(self, row: int, size: int) -> np.ndarray:
        """Return the vector at ``row`` as a dense array."""
        mask = self.rows == row
        return np.bincount(self.dimensions[mask], self.values[mask], size).astype(float)

    def folded(self, size: int) -> np.ndarray:
        """Feature-hash the vectors into ``size`` dense columns, roughly preserving dot products.

        Each column sums several dimensions, with hashed signs so collision errors tend to cancel.
        """
        cells = self.rows * size + self.dimensions % size
        signs = np.where(
            np.bitwise_count(self.dimensions * _HASH_MULTIPLIER) % 2, -1, 1
        )
        return np.bincount(cells, signs * self.values, self.count * size).reshape(
            self.count, size
        )

    def products(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row of a dense matrix (axis 0) with each vector."""
        products = np.zeros((len(matrix), self.count))
        starts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        nonempty_rows = self.rows[starts]
        for dense, row in zip(matrix, products):
            row[nonempty_rows] = np.add.reduceat(
                self.values * dense.take(self.dimensions), starts
            )
        return products

    def squared_distances(
        self, centers: np.ndarray, center_norms: np.ndarray
    ) -> np.ndarray:
        """Compute the squared Euclidean distance from each center (axis 0) to each vector."""
        return np.maximum(
            center_norms[:, None] + self.norms - 2 * self.products(centers), 0
        )

    def nearest(
        self, centers: np.ndarray, center_norms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index of each vector's nearest center and the squared distance to it."""
        distances = self.squared_distances(centers, center_norms)
        min_distances = distances.min(axis=0)
        return (
            np.argmax(distances <= min_distances + TIE_TOLERANCE, axis=0),
            min_distances,
        )

    def dot_products(self, other: "SparseRows") -> np.ndarray:
        """Compute pairwise dot products between this batch (axis 0) and ``other``."""
        products = np.zeros((self.count, other.count))
        shared_dims = np.intersect1d(self.dimensions, other.dimensions)
        for start in range(0, len(shared_dims), MAX_DENSE_DIMENSIONS):
            dimensions = shared_dims[start : start + MAX_DENSE_DIMENSIONS]
            products += self._dense(dimensions) @ other._dense(dimensions).T
        return products

    def sparse_products(self, other: "SparseRows") -> np.ndarray:
        """Compute :meth:`dot_products` for vectors with many rare features, which stay sparse."""
        order = np.argsort(other.dimensions, kind="stable")
        starts = other.dimensions[order].searchsorted(self.dimensions)
        frequencies = (
            other.dimensions[order].searchsorted(self.dimensions, "right") - starts
        )
        products = np.zeros((self.count, other.count))
        frequent_dims = np.unique(self.dimensions[frequencies > RARE_FEATURE_THRESHOLD])
        for start in range(0, len(frequent_dims), MAX_DENSE_DIMENSIONS):
            dimensions = frequent_dims[start : start + MAX_DENSE_DIMENSIONS]
            products += self._dense(dimensions) @ other._dense(dimensions).T
        self_idx = np.flatnonzero(frequencies <= RARE_FEATURE_THRESHOLD)
        for offset in range(RARE_FEATURE_THRESHOLD):
            self_idx = self_idx[frequencies[self_idx] > offset]
            other_idx = order[starts[self_idx] + offset]
            cells = self.rows[self_idx] * other.count + other.rows[other_idx]
            np.add.at(
                products.ravel(), cells, self.values[self_idx] * other.values[other_idx]
            )
        return products

    def distances_to(self, other: "SparseRows") -> np.ndarray:
        """Compute pairwise squared distances between this batch (axis 0) and ``other``."""
        return self.norms[:, None] + other.norms - 2 * self.dot_products(other)

    def _dense(self, dimensions: np.ndarray) -> np.ndarray:
        mask = np.isin(self.dimensions, dimensions)
        matrix = np.zeros((self.count, len(dimensions)))
        matrix[self.rows[mask], dimensions.searchsorted(self.dimensions[mask])] = (
            self.values[mask]
        )
        return matrix


def split_by_group(
    points: pa.RecordBatch, groups: Sequence[int | None]
) -> list[tuple[SparseRows, pa.RecordBatch]]:
    """Return the vectors and rows for each requested ``group``. ``None`` selects all rows."""
    by_group = {}
    for group in set(groups):
        batch = (
            points if group is None else points.filter(pc.equal(points["group"], group))
        )
        by_group[group] = SparseRows.of(batch), batch
    return [by_group[group] for group in groups]


def pack_matrix(matrix: np.ndarray) -> tuple:
    """Encode a matrix in sparse form to reduce broadcast size."""
    nonzero_idx = np.flatnonzero(matrix != 0).astype(np.int32)
    return matrix.shape, nonzero_idx, matrix.ravel()[nonzero_idx], squared_norms(matrix)


def unpack_matrix(packed: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`pack_matrix` output into a dense matrix and its squared row norms."""
    shape, nonzero_idx, values, norms = packed
    matrix = np.zeros(shape)
    matrix.ravel()[nonzero_idx] = values
    return matrix, norms


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def silhouette_scores(
    distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each point's silhouette score, or 0 if its cluster is a singleton or the only one.

    ``distances`` holds the mean distance from the members of each cluster (axis 0) to each point,
    ``labels`` each point's cluster index, and ``sizes`` the cluster sizes.
    """
    is_member = np.arange(len(sizes))[:, None] == labels
    counts = sizes[labels]
    intra = (
        np.where(is_member, distances, 0).sum(axis=0)
        * counts
        / np.maximum(counts - 1, 1)
    )
    inter = np.where(is_member, np.inf, distances).min(axis=0)
    is_defined = (counts > 1) & np.isfinite(inter) & (intra != inter)
    denominator = np.maximum(intra, inter)
    return np.divide(
        inter - intra, denominator, out=np.zeros(len(labels)), where=is_defined
    )


def encode_stripes(total: np.ndarray, first_stripe: int = 0) -> pa.RecordBatch:
    """Encode a flat array as ``(stripe, length, sums)`` rows, skipping all-zero stripes.

    ``sums`` is a losslessly compressed payload of ``length`` bytes: a bitmap of non-zero elements,
    then their byte-shuffled values. Sums of counts differ in few bytes, so they compress best.
    """
    rows = []
    for stripe, start in enumerate(range(0, len(total), STRIPE_CELLS), first_stripe):
        values = total[start : start + STRIPE_CELLS]
        if (nonzero_mask := values != 0).any():
            bitmap = np.packbits(nonzero_mask).tobytes().ljust(STRIPE_CELLS // 8, b"\0")
            payload = (
                bitmap + values[nonzero_mask].view(np.uint8).reshape(-1, 8).T.tobytes()
            )
            sums = pa.compress(payload, "zstd", asbytes=True)
            rows.append({"stripe": stripe, "length": len(payload), "sums": sums})
    return pa.RecordBatch.from_pylist(rows, _STRIPE_SCHEMA)


def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums by stripe, allocating memory only for stripes present in the input."""
    totals = defaultdict(lambda: np.zeros(STRIPE_CELLS))
    for stripe, offsets, sums in _decode_stripes(batches):
        totals[stripe][offsets] += sums
    return (encode_stripes(total, stripe) for stripe, total in totals.items())


def sum_stripes(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    """Sum the rows produced by :func:`encode_stripes` into a flat array."""
    total = np.zeros(size)
    for stripe, offsets, sums in _decode_stripes(batches):
        total[stripe * STRIPE_CELLS + offsets] += sums
    return total


def _decode_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's stripe index and the offsets and values of its non-zero elements."""
    for batch in batches:
        for row in batch.to_pylist():
            payload = np.frombuffer(
                pa.decompress(row["sums"], row["length"], "zstd"), np.uint8
            )
            bitmap, values = np.split(payload, [STRIPE_CELLS // 8])
            sums = np.frombuffer(values.reshape(8, -1).T.tobytes())
            yield row["stripe"], np.flatnonzero(np.unpackbits(bitmap).view(bool)), sums
