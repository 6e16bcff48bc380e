"""Queries that run the clustering and k-search jobs against a new output store."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import FIRST_K, LAST_K
from postlens.operators.profiles import cluster_sizes
from postlens.plans.clustering import Corpus, run_clustering, run_standalone
from postlens.plans.model import CaptionModel
from postlens.plans.search import KSearch, run_choose_k, run_sweep
from postlens.queries.inputs import new_store, read
from postlens.workspace import new_folder


def cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: cluster active users' posts, write five tables, return ``sample_posts``."""
    store = new_store(spark, "clustering")
    run_clustering(store, read(spark, data_dir))
    return store.read("sample_posts")


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's verbose report: fitted centers, k, WSSSE and silhouette score."""
    return run_clustering(
        new_store(spark, "report"), read(spark, data_dir), verbose=True
    ).report()


def standalone_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the word counts and the labeled, tokenized posts, and return the posts."""
    store = new_store(spark, "standalone")
    run_standalone(store, read(spark, data_dir))
    return store.read("sample_posts")


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WSSSE and silhouette score for each k from 2 to 20."""
    return run_sweep(new_store(spark, "sweep"), read(spark, data_dir))


def sweep_then_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's centers and scores with a preceding sweep's scores for the same k."""
    store = new_store(spark, "sweep-and-cluster")
    run_sweep(store, read(spark, data_dir))
    clustering = run_clustering(store, read(spark, data_dir), verbose=True)
    same_k = F.col("cluster") == clustering.k
    sweep_scores = [
        store.read(table).filter(same_k).select("value").scalar().alias(name)
        for table, name in (("wsse", "swept_wssse"), ("evaluator", "swept_silhouette"))
    ]
    report = clustering.report().join(
        cluster_sizes(store.read("sample_posts")), "cluster", "left"
    )
    posts = F.zeroifnull("posts").alias("posts")
    return report.select(
        "cluster", "term", "weight", posts, "wssse", "silhouette", *sweep_scores
    )


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label posts using the k with the best silhouette score.

    The search runs twice: the first run stops once a k is checkpointed, and the second resumes it.
    """
    posts = read(spark, data_dir)
    store = new_store(spark, "choice")
    progress_dir = new_folder(spark, "progress")
    with closing(
        KSearch(Corpus(posts), progress_dir).steps(range(FIRST_K, LAST_K + 1))
    ) as steps:
        next(steps)
    k, score = run_choose_k(store, progress_dir, posts)
    return store.read("sample_posts").select(
        "id",
        "cluster",
        F.lit(k).alias("k"),
        F.lit(score.silhouette).alias("silhouette"),
    )


def label_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then reload it to label both existing and new posts."""
    store = new_store(spark, "model")
    corpus = Corpus(read(spark, data_dir))
    corpus.cluster().model.save(store)

    model = CaptionModel.load(store)
    old_labels = model.label(corpus.sample).select(
        F.lit("old").alias("origin"), "id", "cluster"
    )
    new_labels = model.label_arrivals(read(spark, data_dir, "new_posts"))
    return old_labels.union(new_labels.select(F.lit("new"), "id", "cluster"))
