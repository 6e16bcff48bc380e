"""Queries that ingest post exports and apply the post change log."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.changes import sample_actions, sample_delta
from postlens.operators.sample import build_active_sample
from postlens.plans.clustering import read_result_rows
from postlens.plans.ingest import load_exports
from postlens.plans.mirror import (
    PostsMirror,
    ResultsMirror,
    WordCountMirror,
    run_refresh,
)
from postlens.plans.model import CaptionModel
from postlens.plans.rebuild import merge_post_sources, run_rebuild
from postlens.queries import common_sql as sql
from postlens.queries.inputs import (
    build_keyword_model,
    build_labeled_sample,
    new_store,
    read,
    read_text,
)
from postlens.workspace import new_folder


def load_post_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON Lines exports into a typed table, quarantine bad lines and return line statuses."""
    return load_exports(
        new_store(spark, "exports"), read_text(spark, data_dir, "post_exports")
    )


def merge_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logged inserts, updates and deletes into a stored copy of the posts and return it."""
    mirror = PostsMirror(spark, new_folder(spark, "mirror"))
    mirror.load(read(spark, data_dir))
    mirror.merge(read(spark, data_dir, "post_changes"))
    return mirror.posts()


MERGED_POSTS_SQL = """
SELECT * FROM posts WHERE id NOT IN (SELECT id FROM post_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at)
FROM post_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
"""

_BEFORE_AFTER_SAMPLES = f"""{sql.SAMPLED},
merged AS ({MERGED_POSTS_SQL}),
resampled AS ({sql.sample_query("merged")})"""


def refresh_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample's added, removed and updated posts, whose labels need refreshing."""
    delta = sample_delta(read(spark, data_dir), read(spark, data_dir, "post_changes"))
    return sample_actions(delta)


SAMPLE_CHANGES_SQL = f"""
WITH {_BEFORE_AFTER_SAMPLES}
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'add' WHEN b.id IS NULL THEN 'remove' ELSE 'change' END
           AS action,
       coalesce(b.username, a.username) AS username,
       coalesce(b.desc_image, a.desc_image) AS desc_image
FROM sampled a FULL JOIN resampled b ON a.id = b.id
WHERE a.username IS DISTINCT FROM b.username OR a.desc_image IS DISTINCT FROM b.desc_image
"""


def refresh_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word counts before and after applying the change log."""
    mirror = WordCountMirror(spark, new_folder(spark, "mirror"))
    mirror.load(read(spark, data_dir))
    previous = mirror.word_counts().withColumnRenamed("count", "previous_count")
    mirror.merge(read(spark, data_dir, "post_changes"))
    return previous.join(mirror.word_counts(), "value", "full").fillna(0)


WORD_COUNT_CHANGES_SQL = f"""
WITH {_BEFORE_AFTER_SAMPLES}
SELECT word AS value, coalesce(a.n, 0) AS previous_count, coalesce(b.n, 0) AS count
FROM (SELECT word, count(*) AS n FROM ({sql.words_query("sampled")}) GROUP BY word) a
FULL JOIN (SELECT word, count(*) AS n FROM ({sql.words_query("resampled")}) GROUP BY word) b
USING (word)
"""


def refresh_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the five result tables without refitting; return all their rows."""
    posts = read(spark, data_dir)
    store = new_store(spark, "results")
    mirror_dir = new_folder(spark, "mirror")
    model = build_keyword_model(spark, data_dir, build_active_sample(posts))
    model.save(store)
    mirror = ResultsMirror(spark, mirror_dir, model)
    mirror.load(posts)
    mirror.publish(store)

    changes = read(spark, data_dir, "post_changes")
    run_refresh(store, mirror_dir, posts, changes, model=CaptionModel.load(store))
    return read_result_rows(store)


REFRESHED_TABLES_SQL = f"""
WITH {sql.LABELED},
merged AS ({MERGED_POSTS_SQL}),
resampled AS ({sql.sample_query("merged")}),
relabeled AS ({sql.labels_query("resampled")})
SELECT 'sample_posts' AS table_name, id, username, lang, full_name, followers, desc_image, cluster
FROM relabeled
UNION ALL BY NAME
SELECT 'word_counts' AS table_name, word, count(*) AS count
FROM ({sql.words_query("resampled")})
GROUP BY word
UNION ALL BY NAME
SELECT 'cluster_words' AS table_name, cluster, word, count(*) AS count
FROM (SELECT cluster, unnest(string_split({sql.clean("desc_image")}, ' ')) AS word FROM relabeled)
GROUP BY cluster, word
UNION ALL BY NAME
SELECT DISTINCT 'accounts' AS table_name, username, lang, full_name, followers FROM merged
UNION ALL BY NAME
SELECT DISTINCT 'sample_accounts' AS table_name, username, lang, full_name, followers,
       image_count AS count
FROM resampled
"""


def rebuild_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster posts from all sources and compare their old and new cluster assignments."""
    exports = new_store(spark, "exports")
    store = new_store(spark, "rebuild")
    load_exports(exports, read_text(spark, data_dir, "post_exports"))
    sources = [
        read(spark, data_dir),
        read(spark, data_dir, "new_posts"),
        exports.read("posts"),
    ]
    store.overwrite(
        "posts", merge_post_sources(sources, read(spark, data_dir, "post_changes"))
    )
    old_labels, _ = build_labeled_sample(spark, data_dir, "id")
    return run_rebuild(store, "posts", old_labels)
