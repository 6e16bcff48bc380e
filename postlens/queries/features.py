"""Feature extraction queries: tokens, vocabulary, count vectors and coverage diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators import coverage
from postlens.operators.sample import build_active_sample, materialize_sample_captions
from postlens.operators.vocabulary import Vocabulary, rank_terms
from postlens.operators.words import count_words
from postlens.queries import common_sql as sql
from postlens.queries.inputs import read


def caption_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the sampled raw captions, returning each token with its position."""
    tokens = F.posexplode(text.tokens("desc_image")).alias("position", "token")
    return build_active_sample(read(spark, data_dir)).select("id", tokens)


CAPTION_TOKENS_SQL = f"""
WITH {sql.SAMPLED}
SELECT id, CAST(generate_subscripts(tokens, 1) - 1 AS INT) AS position, unnest(tokens) AS token
FROM (SELECT id, {sql.tokens("desc_image")} AS tokens FROM sampled)
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count vector vocabulary, ranked by term frequency."""
    return rank_terms(count_words(build_active_sample(read(spark, data_dir))))


VOCABULARY_SQL = f"""
WITH {sql.VOCABULARY}
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, term) - 1 AS INT) AS term_index, *
FROM vocabulary
"""


def term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sampled post's bag-of-words vector, one row per term."""
    sample = materialize_sample_captions(read(spark, data_dir), "id")
    vocab = Vocabulary.of_sample(sample)
    return vocab.term_counts(vocab.vectorize(sample), "id")


TERM_VECTORS_SQL = f"""
WITH {sql.VECTORS}
SELECT id, term, CAST(coalesce(tf, 0) AS INT) AS tf FROM sampled LEFT JOIN vectors USING (id)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sample's users, posts and distinct words at each activity threshold."""
    return coverage.threshold_sweep(read(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH counted AS (
    SELECT *, count(desc_image) OVER (PARTITION BY username) AS image_count
    FROM posts
    WHERE username IS NOT NULL
    QUALIFY {sql.HAS_TEXT}
),
words AS ({sql.words_query("counted")})
SELECT min_captions,
       (SELECT count(DISTINCT username) FROM counted WHERE image_count >= min_captions) AS users,
       (SELECT count(*) FROM counted WHERE image_count >= min_captions) AS posts,
       (SELECT count(DISTINCT word) FROM words WHERE image_count >= min_captions) AS words
FROM (SELECT unnest([1, 5, 10, 25, 50, 100]) AS min_captions)
"""


def sample_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and users by outcome: usable for clustering, or the reason they are not."""
    return coverage.sample_funnel(read(spark, data_dir))


SAMPLE_FUNNEL_SQL = f"""
WITH {sql.VECTORS},
judged AS (
    SELECT id, username,
           CASE WHEN username IS NULL THEN 'no_username'
                WHEN count(desc_image) OVER (PARTITION BY username) < 25 THEN 'inactive_user'
                WHEN desc_image IS NULL THEN 'null_caption'
                WHEN NOT {sql.HAS_TEXT} THEN 'blank_caption'
                WHEN id NOT IN (SELECT id FROM vectors) THEN 'zero_vector'
                ELSE 'usable' END AS outcome
    FROM posts
)
SELECT outcome, count(id) AS posts, count(DISTINCT username) AS users
FROM (SELECT unnest({list(coverage.OUTCOMES)}) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""


def ignored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dropped out-of-vocabulary tokens and flag those that cleaning first would recover."""
    sample = materialize_sample_captions(read(spark, data_dir))
    return coverage.ignored_tokens(sample, Vocabulary.of_sample(sample))


IGNORED_TOKENS_SQL = f"""
WITH {sql.VOCABULARY},
ignored AS (
    SELECT token, count(*) AS occurrences, count(DISTINCT id) AS posts,
           regexp_replace(token, '[^a-z]', '', 'g') AS cleaned
    FROM (SELECT id, unnest({sql.tokens("desc_image")}) AS token FROM sampled)
    WHERE token <> '' AND token NOT IN (SELECT term FROM vocabulary)
    GROUP BY token
)
SELECT *, cleaned <> '' AND cleaned IN (SELECT term FROM vocabulary) AS recoverable FROM ignored
"""
