"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import rebatch_by_group
from postlens.llm.tables import materialize_table

# Approximate size in bytes of each batch of edges that a task contracts.
CONTRACTION_BYTES = 16 << 20


class UnionFind:
    """Union-find over the values of an array, addressed by array index."""

    def __init__(self, values: pa.Array):
        self._ranks = (
            pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1
        )
        self._values = values.take(np.unique(self._ranks, return_index=True)[1])
        self._roots = np.arange(len(self._values))

    def roots(self, indices: np.ndarray) -> np.ndarray:
        """Return the component ID of the value at each index."""
        return self._roots[self._ranks[indices]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of indices in ``left`` and ``right``."""
        while (is_disjoint := self.roots(left) != self.roots(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            endpoint_roots = self.roots(left), self.roots(right)
            np.minimum.at(
                self._roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return ``(node, parent)`` edges from each non-root value to its component's minimum."""
        nodes = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        parents = self._values.take(self._roots[nodes])
        return pa.record_batch({"node": self._values.take(nodes), "parent": parents})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum.

    ``edges`` must have non-null ``(node, parent)`` with ``parent < node``. Iterations alternate the
    two star operations of Kiveris et al. (2014): each task contracts its local edges, then each
    edge is redirected to its parent's minimum parent. Edges are only grouped by their larger
    endpoint, so the root of a huge component does not become a hot key.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, parent {node_type}, moved boolean"
    edges = materialize_table(edges, "links").withColumn("moved", F.lit(True))
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize_table(
            by_node.mapInArrow(_contract_edges, schema), "components"
        )
        if stars.filter("moved").isEmpty():
            return stars.select("node", F.col("parent").alias("root"))
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        edges = stars.join(
            materialize_table(grandparents, "parents"), "parent", "left"
        ).select(
            "node",
            F.coalesce("above", "parent").alias("parent"),
            F.col("above").isNotNull().alias("moved"),
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into star graphs.

    A batch is marked ``moved`` if any node had multiple parents or any edge was redirected.
    """
    for batch in rebatch_by_group(batches, ["node"], CONTRACTION_BYTES):
        nodes, parents = batch["node"], batch["parent"]
        union_find = UnionFind(pa.concat_arrays([nodes, parents]))
        union_find.unite(*np.arange(2 * len(batch)).reshape(2, -1))
        conflict = pc.and_(
            pc.equal(nodes[1:], nodes[:-1]), pc.not_equal(parents[1:], parents[:-1])
        )
        changed = bool(batch["moved"].true_count or conflict.true_count)
        stars = union_find.links()
        yield stars.append_column("moved", pa.repeat(changed, len(stars)))
