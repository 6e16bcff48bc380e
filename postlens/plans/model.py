"""The caption model: a vocabulary and cluster centers for labeling posts without fitting."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postlens.operators.centers import Centers, assign_nearest_center
from postlens.operators.sample import filter_captioned_posts
from postlens.operators.vocabulary import Vocabulary
from postlens.sources.stores import Store


@dataclass(frozen=True)
class CaptionModel:
    """Cluster centers and the vocabulary that defines their feature space."""

    vocabulary: Vocabulary
    centers: Centers

    def label(self, posts: DataFrame) -> DataFrame:
        """Add the feature vector, nearest ``cluster`` and ``sq_distance``. Supports streaming."""
        return assign_nearest_center(self.vocabulary.vectorize(posts), self.centers)

    def label_arrivals(self, new_posts: DataFrame) -> DataFrame:
        """Label incoming captioned posts, deduplicating by id to handle redelivery."""
        return self.label(filter_captioned_posts(new_posts).dropDuplicates(["id"]))

    def heaviest_terms(
        self, limit: int | None = 10
    ) -> dict[int, list[tuple[str, float]]]:
        """Return each cluster's top terms by weight, excluding zero weights."""
        top_terms = {}
        for cluster, center in zip(self.centers.clusters, self.centers.weights):
            indices = np.argsort(-center)[:limit]
            pairs = zip(
                self.vocabulary.terms.take(indices).to_pylist(),
                center[indices].tolist(),
            )
            top_terms[cluster] = [(term, weight) for term, weight in pairs if weight]
        return top_terms

    def save(self, store: Store, table: str = "model") -> None:
        """Save the model as ``(cluster, term, weight)`` rows; vocabulary rows have a null cluster.

        Both are written to one table so an interrupted run cannot pair new terms with old centers.
        """
        terms = self.vocabulary.table.select("term")
        centers = self.centers.to_table(self.vocabulary)
        store.overwrite(table, centers.unionByName(terms, allowMissingColumns=True))

    @classmethod
    def load(cls, store: Store, table: str = "model") -> "CaptionModel":
        """Load a model written by :meth:`save`."""
        df = store.read(table)
        vocabulary = Vocabulary(df.filter("cluster IS NULL"))
        return cls(
            vocabulary, Centers.from_table(df.filter("cluster IS NOT NULL"), vocabulary)
        )
