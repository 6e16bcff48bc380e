"""Recluster posts from all sources, aligning the new cluster ids with the existing ones."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import CLUSTERS, MIN_CAPTIONS, SEED
from postlens.operators.changes import is_delete
from postlens.operators.ordering import top_per_group
from postlens.operators.relations import align_cluster_ids
from postlens.plans.clustering import Corpus, build_label_tables, open_posts
from postlens.schema import POST_COLUMNS
from postlens.sources.stores import Store, overwrite_all
from postlens.workspace import materialize


def merge_post_sources(sources: Sequence[DataFrame], changes: DataFrame) -> DataFrame:
    """Deduplicate by id, preferring the latest change, then source order. Drop deleted posts."""
    inputs = [
        changes,
        *(source.withColumn("op", F.lit("insert")) for source in sources),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("layer", F.lit(priority)) for priority, df in enumerate(inputs)),
    )
    deduplicated = top_per_group(combined, ["id"], ["layer", F.desc("change_id")], 1)
    return deduplicated.filter(~is_delete()).select(*POST_COLUMNS)


def run_rebuild(
    store: Store,
    posts: DataFrame | str,
    old_labels: DataFrame,
    *,
    k: int = CLUSTERS,
    min_captions: int = MIN_CAPTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite the main job's five tables, aligning cluster ids to minimize label changes.

    ``old_labels`` has ``id`` and ``cluster``; it may be the ``sample_posts`` being overwritten.
    Returns ``old_cluster``, ``cluster`` and ``status`` for each post in the old or new sample.
    """
    previous = old_labels.select("id", F.col("cluster").alias("old_cluster"))
    corpus = Corpus(open_posts(store, posts), min_captions)
    labeled = materialize(corpus.cluster(k, seed).labeled())
    joined = materialize(previous.join(labeled.select("id", "cluster"), "id", "full"))
    id_mapping = align_cluster_ids(joined.dropna(subset=["cluster"]), k)
    aligned_id = F.get(F.lit(id_mapping), "cluster")
    overwrite_all(
        store,
        corpus.summaries()
        | build_label_tables(labeled.withColumn("cluster", aligned_id)),
    )

    status = (
        F.when(F.isnull("old_cluster"), "entered")
        .when(F.isnull("cluster"), "left")
        .when(F.col("cluster") == F.col("old_cluster"), "kept")
        .otherwise("moved")
    )
    return joined.withColumn("cluster", aligned_id).withColumn("status", status)
