"""Audience and trend queries for the clusters defined by the hand-written ``start_centers``."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import audience, relations
from postlens.operators.accounts import latest_attributes
from postlens.queries import common_sql as sql
from postlens.queries.accounts import CURRENT_ACCOUNTS_SQL
from postlens.queries.inputs import build_labeled_sample, read


def user_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each active user's posts across clusters."""
    labeled, _ = build_labeled_sample(spark, data_dir, "username")
    return audience.user_cluster_mix(labeled)


USER_CLUSTER_MIX_SQL = f"""
WITH {sql.LABELED}
SELECT username, cluster, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY username) AS share,
       row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, cluster) = 1 AS is_main
FROM labeled
GROUP BY username, cluster
"""


def cluster_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user and follower counts by each account's primary cluster and language."""
    labeled, _ = build_labeled_sample(spark, data_dir, "username")
    return audience.cluster_audience(labeled, latest_attributes(read(spark, data_dir)))


CLUSTER_AUDIENCE_SQL = f"""
SELECT cluster, lang, count(*) AS users, CAST(sum(followers) AS BIGINT) AS total_followers,
       median(followers) AS median_followers
FROM ({USER_CLUSTER_MIX_SQL}) JOIN ({CURRENT_ACCOUNTS_SQL}) USING (username)
WHERE is_main
GROUP BY cluster, lang
"""


def cluster_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's monthly post count, user count, share and growth."""
    labeled, model = build_labeled_sample(spark, data_dir, "username", "created_at")
    return audience.cluster_trend(labeled, model.centers)


CLUSTER_TREND_SQL = f"""
WITH {sql.LABELED},
dated AS (SELECT *, {sql.utc("month", "created_at")} AS month FROM labeled),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM dated
),
counted AS (
    SELECT month, cluster, count(id) AS posts, count(DISTINCT username) AS users
    FROM (SELECT month, unnest((SELECT list(cluster) FROM centers)) AS cluster FROM months)
    LEFT JOIN dated USING (month, cluster)
    GROUP BY month, cluster
)
SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY month), 0) AS share,
       posts - lag(posts) OVER (PARTITION BY cluster ORDER BY month) AS growth
FROM counted
"""


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare existing and new posts using the same centers; drift suggests a refit is needed."""
    labeled, model = build_labeled_sample(spark, data_dir)
    new_labeled = model.label_arrivals(read(spark, data_dir, "new_posts"))
    return audience.cluster_drift(labeled, new_labeled, model.centers)


CLUSTER_DRIFT_SQL = f"""
WITH {sql.LABELED_ARRIVALS},
o AS (SELECT cluster, count(*) AS n, avg(sq_distance) AS distance FROM labeled GROUP BY 1),
n AS (SELECT cluster, count(*) AS n, avg(sq_distance) AS distance FROM labeled_arrivals GROUP BY 1)
SELECT cluster, coalesce(o.n, 0) AS old_count, coalesce(n.n, 0) AS new_count,
       coalesce(o.n, 0) / sum(o.n) OVER () AS old_share,
       coalesce(n.n, 0) / sum(n.n) OVER () AS new_share,
       o.distance AS old_distance, n.distance AS new_distance
FROM centers LEFT JOIN o USING (cluster) LEFT JOIN n USING (cluster)
"""


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster transitions between users' consecutive posts, including self-transitions."""
    labeled, _ = build_labeled_sample(spark, data_dir, "id", "username", "created_at")
    return relations.cluster_transitions(labeled)


CLUSTER_TRANSITIONS_SQL = f"""
WITH {sql.LABELED},
steps AS (
    SELECT username, cluster AS from_cluster,
           lead(cluster) OVER (PARTITION BY username ORDER BY created_at, id) AS to_cluster
    FROM labeled
    WHERE created_at IS NOT NULL
),
counted AS (
    SELECT from_cluster, to_cluster, count(*) AS transitions, count(DISTINCT username) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS probability
    FROM steps
    WHERE to_cluster IS NOT NULL
    GROUP BY from_cluster, to_cluster
)
SELECT *, probability * sum(transitions) OVER () / sum(transitions) OVER (PARTITION BY to_cluster)
           AS lift
FROM counted
"""
