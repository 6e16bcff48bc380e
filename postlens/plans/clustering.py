"""Batch jobs that cluster a table of posts and store the results."""

import logging
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import CLUSTERS, MIN_CAPTIONS, SEED
from postlens.functions import text
from postlens.functions.vectors import FEATURES
from postlens.operators.accounts import distinct_accounts
from postlens.operators.centers import Centers, assign_nearest_center
from postlens.operators.kmeans import RunConfig, check_k, fit_kmeans
from postlens.operators.points import as_points
from postlens.operators.profiles import cluster_word_counts, cluster_words
from postlens.operators.sample import (
    CAPTION_COUNT_COL,
    aggregate_accounts,
    build_active_sample,
)
from postlens.operators.scores import Score, score
from postlens.operators.vocabulary import Vocabulary, rank_terms
from postlens.operators.words import count_words, with_word_ids
from postlens.plans.model import CaptionModel
from postlens.schema import ACCOUNT_ATTRIBUTES, PER_POST_COLUMNS, check_columns
from postlens.sources.stores import Store, overwrite_all
from postlens.workspace import materialize

log = logging.getLogger(__name__)


class Corpus:
    """The sampled posts with their word counts and feature vectors, computed once per job.

    Non-file sources, such as a live database, are read once into a snapshot so that all tables in
    a run are derived from the same rows.

    Set ``with_accounts`` if the job writes :meth:`summaries`. Accounts are then aggregated in the
    same pass that counts captions per user.
    """

    def __init__(
        self,
        posts: DataFrame,
        min_captions: int = MIN_CAPTIONS,
        *,
        with_accounts: bool = False,
    ):
        reserved = ["image_count", "cluster", "sq_distance"]
        check_columns(posts, ["username", "desc_image"], reserved)
        self.posts = posts if posts.inputFiles() else materialize(posts)
        self._tallies = (
            materialize(aggregate_accounts(self.posts)) if with_accounts else None
        )
        sample = materialize(
            build_active_sample(self.posts, min_captions, self._tallies)
        )
        self.word_counts = materialize(count_words(sample))
        self.vocabulary = Vocabulary(rank_terms(self.word_counts)).required()
        self.vectorized = materialize(self.vocabulary.vectorize(sample))
        self.sample = self.vectorized.drop(FEATURES)
        self.points = as_points(self.vectorized)

    def summaries(self) -> dict[str, DataFrame]:
        """Return the output tables that do not depend on a fitted model, keyed by name."""
        preaggregated = self._tallies is not None
        return {
            "accounts": (
                self._tallies.drop(CAPTION_COUNT_COL)
                if preaggregated
                else distinct_accounts(self.posts)
            ),
            "sample_accounts": distinct_accounts(self.sample),
            "word_counts": with_word_ids(self.word_counts),
        }

    def cluster(self, k: int = CLUSTERS, seed: int = SEED) -> "Clustering":
        """Fit k-means to all sampled posts, including those with an all-zero vector."""
        return Clustering(
            self,
            k,
            *fit_kmeans(self.points, len(self.vocabulary), [RunConfig(k, seed)]),
        )


@dataclass(frozen=True)
class Clustering:
    """A k-means fit of a corpus. Scores require two extra passes and are computed lazily."""

    corpus: Corpus
    k: int
    centers: Centers

    def labeled(self, **extra_cols: Column) -> DataFrame:
        """Return the sampled posts' original columns, then any extra columns, then ``cluster``."""
        labeled = assign_nearest_center(
            self.corpus.vectorized.withColumns(extra_cols), self.centers
        )
        return labeled.drop("image_count", FEATURES, "sq_distance")

    @property
    def model(self) -> CaptionModel:
        """The fitted vocabulary and centers, which can be saved or used to label other posts."""
        return CaptionModel(self.corpus.vocabulary, self.centers)

    @cached_property
    def score(self) -> Score:
        """The sum of squared errors (WSSSE) for the final centers, and the silhouette score."""
        return score(self.corpus.points, [self.centers])[0]

    def report(self) -> DataFrame:
        """Return the centers as ``(cluster, term, weight)`` with k and both scores on every row."""
        return build_fit_report(self.model, self.k, self.score)

    def log_report(self) -> None:
        """Log all terms of each center by descending weight, then k and both scores."""
        for cluster, terms in self.model.heaviest_terms(limit=None).items():
            weights = ", ".join(f"{term!r} {weight:.6g}" for term, weight in terms)
            log.info("center %d: %s", cluster, weights)
        log_score(self.k, self.score)


def run_clustering(
    store: Store,
    posts: DataFrame | str = "posts",
    *,
    k: int = CLUSTERS,
    min_captions: int = MIN_CAPTIONS,
    seed: int = SEED,
    verbose: bool = False,
    word_rows: bool = False,
) -> Clustering:
    """Run the main job: cluster active users' posts and overwrite five tables in the store.

    The tables are ``accounts``, ``sample_accounts``, ``word_counts``, ``sample_posts`` and
    ``cluster_words``. Nothing is written until the fit succeeds, and each table is fully
    overwritten, so an interrupted run can be recovered by rerunning the job.

    ``posts`` is a DataFrame or the name of a table in the store. ``verbose`` logs the centers and
    scores. For ``word_rows``, see :func:`build_label_tables`.
    """
    check_k(k)
    corpus = Corpus(open_posts(store, posts), min_captions, with_accounts=True)
    clustering = corpus.cluster(k, seed)
    overwrite_all(
        store, corpus.summaries() | build_label_tables(clustering.labeled(), word_rows)
    )
    if verbose:
        clustering.log_report()
    return clustering


def build_label_tables(
    labeled: DataFrame, word_rows: bool = False
) -> dict[str, DataFrame]:
    """Build the ``sample_posts`` and ``cluster_words`` output tables, keyed by name.

    With ``word_rows``, ``cluster_words`` has one row per cluster and word instead of two arrays per
    cluster. This long format scales to any number of words.
    """
    build_profile = cluster_word_counts if word_rows else cluster_words
    return {"sample_posts": labeled, "cluster_words": build_profile(labeled)}


def read_result_rows(store: Store) -> DataFrame:
    """Union the main job's five output tables, for comparing two destinations."""
    account_cols = ["username", *ACCOUNT_ATTRIBUTES]
    exploded_words = F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    columns_by_table = {
        "sample_posts": ["id", *account_cols, "desc_image", "cluster"],
        "word_counts": [F.col("value").alias("word"), "count"],
        "cluster_words": ["cluster", exploded_words],
        "accounts": account_cols,
        "sample_accounts": [*account_cols, F.col("image_count").alias("count")],
    }
    dfs = [
        store.read(table).select(F.lit(table).alias("table_name"), *columns)
        for table, columns in columns_by_table.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_result_totals(store: Store) -> DataFrame:
    """Return a control ``total`` for each of the main job's tables, for validating a rerun.

    The total is the row count, or the sum of all counts for ``cluster_words``. Totals are
    independent of the fit, so they match across complete runs on the same posts. The store must
    preserve array columns.
    """
    row_count_tables = ("accounts", "sample_accounts", "word_counts", "sample_posts")
    measures = {
        **dict.fromkeys(row_count_tables, F.lit(1)),
        "cluster_words": F.explode("counts"),
    }
    dfs = [
        store.read(table).select(
            F.lit(table).alias("table_name"), measure.alias("amount")
        )
        for table, measure in measures.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name")
        .agg(F.sum("amount").alias("total"))
    )


def run_standalone(store: Store, posts: DataFrame | str = "posts") -> Clustering:
    """Cluster any table with ``username`` and ``desc_image`` columns using default settings.

    Overwrites only ``word_counts``, as ``(value, word_count)``, and ``sample_posts``, which also
    includes each post's ``tokens``. Scores are always logged.
    """
    posts = open_posts(store, posts, required=())
    check_columns(posts, [], reserved=["tokens"])
    corpus = Corpus(posts)
    clustering = corpus.cluster()
    tables = {
        "word_counts": corpus.word_counts.toDF("value", "word_count"),
        "sample_posts": clustering.labeled(tokens=text.tokens("desc_image")),
    }
    overwrite_all(store, tables)
    log_score(CLUSTERS, clustering.score)
    return clustering


def run_labeling(store: Store, posts: DataFrame | str = "new_posts") -> None:
    """Label captioned posts with the store's saved model and overwrite ``labeled_posts``."""
    labeled = CaptionModel.load(store).label_arrivals(
        open_posts(store, posts, required=("id",))
    )
    store.overwrite("labeled_posts", labeled.drop(FEATURES))


def run_word_counts(
    store: Store,
    posts: DataFrame | str = "posts",
    table: str = "word_counts",
    *,
    min_captions: int = MIN_CAPTIONS,
) -> None:
    """Overwrite ``table`` with the sample's ``(value, word_count)`` rows, without clustering."""
    sample = build_active_sample(open_posts(store, posts, required=()), min_captions)
    store.overwrite(table, count_words(sample).toDF("value", "word_count"))


def open_posts(
    store: Store, posts: DataFrame | str, required: tuple[str, ...] = PER_POST_COLUMNS
) -> DataFrame:
    """Resolve a job's input, validate its columns, and register it as the temp view ``posts``."""
    if isinstance(posts, str):
        posts = store.read(posts)
    check_columns(posts, dict.fromkeys(["username", "desc_image", *required]))
    posts.createOrReplaceTempView("posts")
    return posts


def build_fit_report(model: CaptionModel, k: int, metrics: Score) -> DataFrame:
    """Return the model's centers with ``k``, ``wssse`` and ``silhouette`` on every row."""
    return model.centers.to_table(model.vocabulary).withColumns(
        {
            "k": F.lit(k),
            "wssse": F.lit(metrics.wssse),
            "silhouette": F.lit(metrics.silhouette).cast("double"),
        }
    )


def log_score(k: int, metrics: Score) -> None:
    """Log a fit's WSSSE and silhouette score."""
    log.info(
        "k = %d: squared error %s, silhouette %s", k, metrics.wssse, metrics.silhouette
    )
