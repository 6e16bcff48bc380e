"""Hyperparameter search jobs that fit and score a range of cluster counts."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import FIRST_K, LAST_K, MIN_CAPTIONS, SEED
from postlens.operators.centers import Centers
from postlens.operators.kmeans import RunConfig, init_centers
from postlens.operators.lloyd import converge, group_into_passes, refine_centers
from postlens.operators.points import cached
from postlens.operators.scores import Score, score
from postlens.plans.clustering import (
    Clustering,
    Corpus,
    build_fit_report,
    log_score,
    open_posts,
)
from postlens.plans.model import CaptionModel
from postlens.sources.batches import BatchTable
from postlens.sources.stores import Store, overwrite_all

SCORE_SCHEMA = pa.schema(
    {"k": pa.int32(), "wssse": pa.float64(), "silhouette": pa.float64()}
)
REPORT_SCHEMA = (
    "cluster int, term string, weight double, k int, wssse double, silhouette double"
)


def fit_each_k(
    corpus: Corpus, k_values: Sequence[int], seed: int, promptly: bool = False
) -> Iterator[tuple[int, Centers, Score]]:
    """Fit and score each k. Each fit is identical to the main job's for the same k and seed.

    Fits are batched, as memory allows, to share passes over the vectors. With ``promptly``, each is
    scored and yielded as soon as it converges rather than with its batch, at a cost of two passes.
    """
    num_features = len(corpus.vocabulary)
    with cached(corpus.points) as points:
        for k_batch in group_into_passes(
            k_values, [k * num_features for k in k_values]
        ):
            initial_centers = init_centers(
                points, num_features, [RunConfig(k, seed) for k in k_batch]
            )
            if promptly:
                fit_groups = converge(points, initial_centers)
            else:
                fit_groups = [dict(enumerate(refine_centers(points, initial_centers)))]
            for fits in fit_groups:
                center_sets = [fit.centers for fit in fits.values()]
                for index, centers, result in zip(
                    fits, center_sets, score(points, center_sets)
                ):
                    log_score(k_batch[index], result)
                    yield k_batch[index], centers, result


def run_sweep(
    store: Store,
    posts: DataFrame | str = "posts",
    first_k: int = FIRST_K,
    last_k: int = LAST_K,
    *,
    min_captions: int = MIN_CAPTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Score every k in an inclusive range and return ``(k, wssse, silhouette)``.

    Overwrites the account and word tables, ``wsse`` (squared errors) and ``evaluator``
    (silhouettes). Both score tables are ``(cluster, value)``, with k in the ``cluster`` column.
    Does not select a best k. Each fit is a local optimum, so the error can increase with k.
    """
    corpus = Corpus(open_posts(store, posts), min_captions)
    rows = [
        {"k": k, "wssse": result.wssse, "silhouette": result.silhouette}
        for k, _, result in fit_each_k(corpus, range(first_k, last_k + 1), seed)
    ]
    scores = corpus.posts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, SCORE_SCHEMA)
    )
    score_tables = {
        table: scores.select("k", metric).toDF("cluster", "value").coalesce(1)
        for table, metric in (("wsse", "wssse"), ("evaluator", "silhouette"))
    }
    overwrite_all(store, corpus.summaries() | score_tables)
    return scores


class KSearch:
    """A resumable search for the best k that checkpoints each completed fit.

    Checkpoints are keyed by a fingerprint of the sampled captions and the seed. If either
    changes, reusing the directory starts a new search instead of returning stale fits.
    """

    def __init__(self, corpus: Corpus, checkpoint_dir: str, seed: int = SEED):
        self._corpus = corpus
        self._seed = seed
        hash_sum = F.sum(F.xxhash64("desc_image", F.lit(seed)).cast("decimal(38)"))
        fingerprint = corpus.sample.agg(F.md5(hash_sum.cast("string"))).first()[0]
        self._fits = BatchTable(
            corpus.posts.sparkSession, f"{checkpoint_dir}/{fingerprint}", REPORT_SCHEMA
        )

    def steps(self, k_values: Sequence[int]) -> Iterator[int]:
        """Fit each k that has no checkpoint, yielding it once its fit is saved."""
        missing = sorted(set(k_values) - set(self._fits.batches()))
        for k, centers, result in fit_each_k(
            self._corpus, missing, self._seed, promptly=True
        ):
            model = CaptionModel(self._corpus.vocabulary, centers)
            self._fits.write(k, build_fit_report(model, k, result))
            yield k

    def advance(self, k_values: Sequence[int]) -> list[int]:
        """Run :meth:`steps` to completion and return the newly fitted k values."""
        return sorted(self.steps(k_values))

    def best(self, k_values: Sequence[int]) -> tuple[int, Centers, Score]:
        """Run any missing fits and return the best by silhouette, breaking ties by lowest k."""
        self.advance(k_values)
        scores = (
            self._fits.read_batches(k_values)
            .select("k", "wssse", "silhouette")
            .dropna()
        )
        best = scores.orderBy(F.desc("silhouette"), "k").first()
        if best is None:
            raise ValueError("no k can be chosen: no fit has more than one cluster")
        centers = Centers.from_table(
            self._fits.read_batches([best.k]), self._corpus.vocabulary
        )
        return best.k, centers, Score(best.wssse, best.silhouette)


def run_choose_k(
    store: Store,
    checkpoint_dir: str,
    posts: DataFrame | str = "posts",
    first_k: int = FIRST_K,
    last_k: int = LAST_K,
    *,
    min_captions: int = MIN_CAPTIONS,
    seed: int = SEED,
) -> tuple[int, Score]:
    """Overwrite ``sample_posts`` with labels from the best k in a range; return k and its score.

    An interrupted run resumes from the fits saved in ``checkpoint_dir``.
    """
    corpus = Corpus(open_posts(store, posts), min_captions)
    k, centers, result = KSearch(corpus, checkpoint_dir, seed).best(
        range(first_k, last_k + 1)
    )
    store.overwrite("sample_posts", Clustering(corpus, k, centers).labeled())
    return k, result
