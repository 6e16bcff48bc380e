"""Profiles and quality metrics for the clusters defined by the hand-written ``start_centers``."""

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.vectors import FEATURES
from postlens.operators import profiles, scores
from postlens.operators.points import as_points
from postlens.operators.projection import with_map_position
from postlens.operators.relations import build_ward_tree
from postlens.queries import common_sql as sql
from postlens.queries.inputs import build_labeled_sample, read, write_and_read_back
from postlens.workspace import materialize


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sampled post's nearest predefined center and squared distance without fitting."""
    labeled, _ = build_labeled_sample(spark, data_dir, "id", "username")
    return labeled.select("id", "username", "cluster", "sq_distance")


NEAREST_CENTER_SQL = (
    f"WITH {sql.LABELED} SELECT id, username, cluster, sq_distance FROM labeled"
)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean vector as term weights."""
    labeled, model = build_labeled_sample(spark, data_dir)
    vectors = materialize(labeled.select("cluster", FEATURES))
    return profiles.cluster_means(vectors, model.vocabulary)


CLUSTER_CENTERS_SQL = f"""
WITH {sql.LABELED}
SELECT cluster, term, sum(tf) / size AS weight, size AS posts
FROM labeled JOIN vectors USING (id) JOIN sizes USING (cluster)
GROUP BY cluster, term, size
"""


def cluster_wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squared errors per predefined center and in total."""
    labeled, model = build_labeled_sample(spark, data_dir)
    return scores.squared_error_by_cluster(labeled, model.centers)


CLUSTER_WSSSE_SQL = f"""
WITH {sql.LABELED}
SELECT *, sum(wssse) OVER () AS total_wssse
FROM (
    SELECT cluster, count(id) AS posts, coalesce(sum(sq_distance), 0) AS wssse
    FROM centers LEFT JOIN labeled USING (cluster)
    GROUP BY cluster
)
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster separation with the exact silhouette score, per cluster and overall."""
    labeled, model = build_labeled_sample(spark, data_dir)
    return scores.silhouette_by_cluster(as_points(labeled), model.centers)


CLUSTER_SILHOUETTE_SQL = f"""
WITH {sql.LABELED},
points AS (
    SELECT id, cluster, coalesce(sum(tf * tf), 0) AS length
    FROM labeled LEFT JOIN vectors USING (id)
    GROUP BY ALL
),
targets AS (SELECT cluster AS target, count(*) AS n, sum(length) AS lengths FROM points GROUP BY 1),
sums AS (
    SELECT cluster AS target, term, sum(tf) AS total
    FROM labeled JOIN vectors USING (id)
    GROUP BY ALL
),
dots AS (
    SELECT id, target, sum(tf * total) AS dot FROM vectors JOIN sums USING (term) GROUP BY ALL
),
summed AS (
    SELECT id, cluster, target, n, n * length + lengths - 2 * coalesce(dot, 0) AS distances
    FROM (SELECT *, unnest((SELECT list(target) FROM targets)) AS target FROM points)
    JOIN targets USING (target)
    LEFT JOIN dots USING (id, target)
),
sides AS (
    SELECT id, cluster, min(distances / nullif(n - 1, 0)) FILTER (target = cluster) AS a,
           min(distances / n) FILTER (target <> cluster) AS b
    FROM summed
    GROUP BY id, cluster
),
scored AS (
    SELECT cluster, CASE WHEN b IS NULL THEN NULL
                         WHEN a IS NULL OR a = b THEN 0
                         ELSE (b - a) / greatest(a, b) END AS score
    FROM sides
)
SELECT cluster, count(*) AS posts, avg(score) AS silhouette,
       (SELECT avg(score) FROM scored) AS overall
FROM scored
GROUP BY cluster
"""


def cluster_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts as one row per cluster and word, for profiles too large to store as arrays."""
    labeled, _ = build_labeled_sample(spark, data_dir)
    return profiles.cluster_word_counts(labeled)


CLUSTER_WORD_COUNTS_SQL = f"""
WITH {sql.LABELED}
SELECT cluster, word, count(*) AS count
FROM (SELECT cluster, unnest(string_split({sql.clean("desc_image")}, ' ')) AS word FROM labeled)
GROUP BY cluster, word
"""


def cluster_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``cluster_words`` table with each cluster's words and counts as parallel arrays."""
    labeled, _ = build_labeled_sample(spark, data_dir)
    return write_and_read_back("cluster_words", profiles.cluster_words(labeled))


CLUSTER_WORDS_SQL = f"""
SELECT cluster, list(word ORDER BY count DESC, word) AS words,
       list(count ORDER BY count DESC, word) AS counts
FROM ({CLUSTER_WORD_COUNTS_SQL})
GROUP BY cluster
"""


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each cluster."""
    labeled, _ = build_labeled_sample(spark, data_dir)
    return profiles.cluster_keywords(
        materialize(labeled.select("cluster", "desc_image"))
    )


CLUSTER_KEYWORDS_SQL = f"""
WITH {sql.LABELED},
held AS (
    SELECT cluster, word, count(DISTINCT id) AS posts FROM ({sql.words_query("labeled")}) GROUP BY ALL
),
scored AS (
    SELECT cluster, word, posts,
           (posts * others - (sum(posts) OVER (PARTITION BY word) - posts) * size) / (size * others)
               AS score
    FROM held
    JOIN (SELECT *, greatest(sum(size) OVER () - size, 1) AS others FROM sizes) USING (cluster)
)
SELECT cluster,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY score DESC, word) AS INT) AS rank,
       word, posts, score
FROM scored
QUALIFY rank <= 10
"""


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five distinct captions closest to its center."""
    labeled, _ = build_labeled_sample(spark, data_dir, "id")
    return profiles.cluster_exemplars(labeled)


CLUSTER_EXEMPLARS_SQL = f"""
WITH {sql.LABELED},
captions AS (
    SELECT cluster, min(id) AS id, desc_image, count(*) AS posts, sq_distance
    FROM labeled
    GROUP BY ALL
)
SELECT cluster,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY sq_distance, posts DESC, id) AS INT)
           AS rank,
       id, desc_image, posts, sq_distance
FROM captions
QUALIFY rank <= 5
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose distance to the center exceeds their cluster's 95th percentile."""
    labeled = materialize(nearest_center(spark, data_dir))
    return profiles.cluster_outliers(labeled).select(*labeled.columns, "cutoff")


CLUSTER_OUTLIERS_SQL = f"""
WITH {sql.LABELED},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY cluster ORDER BY sq_distance) AS place FROM labeled
),
cutoffs AS (
    SELECT cluster, min(sq_distance) AS cutoff
    FROM placed JOIN sizes USING (cluster)
    WHERE 100 * place >= 95 * size
    GROUP BY cluster
)
SELECT id, username, cluster, sq_distance, cutoff
FROM labeled JOIN cutoffs USING (cluster)
WHERE sq_distance > cutoff
"""


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clusters against hand-labeled topics using purity, NMI and adjusted Rand index."""
    labeled, _ = build_labeled_sample(spark, data_dir, "id")
    return scores.label_agreement(labeled, read(spark, data_dir, "post_labels"))


CLUSTER_LABEL_AGREEMENT_SQL = f"""
WITH {sql.LABELED},
cells AS (
    SELECT count(*) AS n, sum(count(*)) OVER () AS total,
           sum(count(*)) OVER (PARTITION BY cluster) AS in_cluster,
           sum(count(*)) OVER (PARTITION BY topic) AS in_topic,
           row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC) = 1 AS commonest
    FROM labeled JOIN post_labels ON id = post_id
    WHERE topic IS NOT NULL
    GROUP BY cluster, topic
),
sums AS (
    SELECT sum(n) AS posts, sum(n) FILTER (commonest) AS pure,
           sum(n * ln(n * total / (in_cluster * in_topic))) AS information,
           sum(n * (ln(total / in_cluster) + ln(total / in_topic))) / 2 AS entropy,
           sum(n * (n - 1)) AS same_both, sum(n * (in_cluster - 1)) AS same_cluster,
           sum(n * (in_topic - 1)) AS same_topic,
           same_cluster * same_topic / nullif(sum(n * (total - 1)), 0) AS expected
    FROM cells
)
SELECT CAST(coalesce(posts, 0) AS BIGINT) AS posts, pure / posts AS purity,
       information / nullif(entropy, 0) AS nmi,
       (same_both - expected) / nullif((same_cluster + same_topic) / 2 - expected, 0) AS ari
FROM sums
"""


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sampled post's cluster and 2D projection, for plotting cluster overlap."""
    labeled, model = build_labeled_sample(spark, data_dir, "id")
    vectors = materialize(labeled.select("id", "cluster", FEATURES))
    return with_map_position(vectors, len(model.vocabulary)).drop(FEATURES)


def cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hierarchy of related clusters using Ward linkage, lowest-cost merge first."""
    labeled, model = build_labeled_sample(spark, data_dir)
    return build_ward_tree(as_points(labeled), model.centers)
