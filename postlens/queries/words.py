"""Word-level caption queries: counts, co-occurrence, top words per user and trends."""

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import text
from postlens.operators import communities, words
from postlens.operators.pairs import frequent_word_pairs
from postlens.operators.sample import build_active_sample, materialize_sample_captions
from postlens.plans.index import build_index, search_index
from postlens.queries import common_sql as sql
from postlens.queries.inputs import new_store, read, read_text, write_and_read_back


def clean_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each caption to lowercase ASCII letters and whitespace."""
    return read(spark, data_dir).select("id", text.clean("desc_image").alias("clean"))


CLEAN_CAPTIONS_SQL = f"SELECT id, {sql.clean('desc_image')} AS clean FROM posts"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``word_counts``: each word in the sample, its count and a unique id."""
    counts = words.count_words(build_active_sample(read(spark, data_dir)))
    return write_and_read_back("word_counts", words.with_word_ids(counts))


# The ids are arbitrary, so this query returns only the other two columns.
WORD_COUNTS_SQL = f"""
WITH {sql.WORDS} SELECT word AS value, count(*) AS count FROM words GROUP BY word
"""


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that frequently co-occur in a caption, with their lift."""
    return frequent_word_pairs(materialize_sample_captions(read(spark, data_dir)))


WORD_PAIRS_SQL = f"""
WITH {sql.WORDS},
held AS (
    SELECT id, word, count(*) OVER (PARTITION BY word) AS holders,
           (SELECT count(*) FROM sampled) AS total
    FROM (SELECT DISTINCT id, word FROM words)
    QUALIFY holders >= greatest(2, total / 1000)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS posts,
       count(*) * a.total / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.word < b.word
GROUP BY a.word, b.word, a.holders, b.holders, a.total
HAVING count(*) >= greatest(2, a.total / 1000)
"""


def user_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's five most distinctive words by TF-IDF."""
    return words.user_top_words(
        materialize_sample_captions(read(spark, data_dir), "username")
    )


USER_TOP_WORDS_SQL = f"""
WITH {sql.WORDS},
scored AS (
    SELECT username, word, count(*) AS occurrences,
           count(*) * ln((SELECT count(DISTINCT username) FROM sampled)
                         / count(*) OVER (PARTITION BY word)) AS score
    FROM words
    GROUP BY username, word
)
SELECT username,
       CAST(row_number() OVER (PARTITION BY username ORDER BY round(score, 6) DESC, word) AS INT)
           AS rank,
       word, occurrences, score
FROM scored
QUALIFY rank <= 5
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten fastest-rising words in active users' captions."""
    return words.trending_words(build_active_sample(read(spark, data_dir)))


TRENDING_WORDS_SQL = f"""
WITH {sql.WORDS},
monthly AS (
    SELECT {sql.utc("month", "created_at")} AS month, word, count(*) AS n
    FROM words
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT month, sum(n) AS total FROM monthly GROUP BY month),
compared AS (
    SELECT m.month, m.word, m.n AS occurrences, coalesce(p.n, 0) AS previous,
           (m.n * pt.total - coalesce(p.n, 0) * t.total) / (t.total * pt.total) AS rise
    FROM monthly m
    JOIN totals t ON t.month = m.month
    JOIN totals pt ON pt.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN monthly p ON p.month = pt.month AND p.word = m.word
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY rise DESC, word) AS INT) AS rank,
       word, occurrences, previous, rise
FROM compared
WHERE rise > 0
QUALIFY rank <= 10
"""


def new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in new posts that are missing from the word counts, as a signal to refit."""
    known_words = words.count_words(build_active_sample(read(spark, data_dir)))
    return words.find_unknown_words(read(spark, data_dir, "new_posts"), known_words)


NEW_WORDS_SQL = f"""
WITH {sql.WORDS}, arrivals AS (SELECT DISTINCT * FROM new_posts)
SELECT word, count(*) AS occurrences, count(DISTINCT username) AS users,
       min(created_at) AS first_seen
FROM ({sql.words_query("arrivals")})
WHERE word NOT IN (SELECT word FROM words)
GROUP BY word
"""


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topics as communities of co-occurring words, without a preset topic count."""
    return communities.detect_word_communities(word_pairs(spark, data_dir))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index and return the top 100 posts per predefined keyword list by BM25."""
    store = new_store(spark, "index")
    build_index(store, read_text(spark, data_dir))
    keywords = read(spark, data_dir, "start_centers")
    return search_index(store, keywords.withColumnRenamed("cluster_no", "search_no"))


SEARCH_RESULTS_SQL = f"""
WITH postings AS (SELECT id, word, count(*) AS f FROM ({sql.words_query("posts")}) GROUP BY id, word),
lengths AS (
    SELECT id, sum(f) AS length, count(*) OVER () AS n, avg(sum(f)) OVER () AS mean
    FROM postings
    GROUP BY id
),
holders AS (SELECT word, count(*) AS d FROM postings GROUP BY word),
keywords AS (SELECT cluster_no AS search_no, weight, term AS desc_image FROM start_centers),
scored AS (
    SELECT search_no, id,
           sum(weight * ln(1 + (n - d + 0.5) / (d + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM ({sql.words_query("keywords")})
    JOIN postings USING (word) JOIN holders USING (word) JOIN lengths USING (id)
    GROUP BY search_no, id
)
SELECT search_no,
       CAST(row_number() OVER (PARTITION BY search_no ORDER BY round(score, 6) DESC, id) AS INT)
           AS rank,
       id, score
FROM scored
QUALIFY rank <= 100
"""
