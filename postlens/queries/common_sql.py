"""Shared DuckDB common table expressions (CTEs) used to build the ``*_SQL`` constants.

DuckDB's ``\\s`` does not match vertical tabs and its default ``trim`` also strips non-breaking
spaces, so whitespace characters are always listed explicitly.
"""

WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
HAS_TEXT = "trim(desc_image, ' ') <> ''"


def clean(text: str) -> str:
    """Build an expression that keeps ASCII letters and whitespace, then lowercases and trims."""
    return rf"trim(lower(regexp_replace({text}, '[^a-zA-Z\s\x0b]', '', 'g')), {WHITESPACE})"


def tokens(text: str) -> str:
    """Build an expression that splits text on whitespace into lowercase tokens."""
    trimmed = f"rtrim({text}, {WHITESPACE})"
    return rf"if({trimmed} = '', [], string_split_regex(lower({trimmed}), '[\s\x0b]'))"


def utc(unit: str, timestamp: str) -> str:
    """Build an expression that truncates a timestamp to its UTC day or month, as a date."""
    return f"CAST(date_trunc('{unit}', make_timestamp(epoch_us({timestamp}))) AS DATE)"


def sample_query(table: str) -> str:
    """Build a query that selects active users' captioned posts."""
    return f"""
    SELECT image_count, p.*
    FROM {table} p
    JOIN (SELECT username, count(desc_image) AS image_count FROM {table} GROUP BY username) u
      ON p.username = u.username
    WHERE image_count >= 25 AND {HAS_TEXT}"""


def words_query(table: str) -> str:
    """Build a query that explodes each caption into one row per ``word``."""
    return f"""
    SELECT * EXCLUDE (piece), trim(piece, {WHITESPACE}) AS word
    FROM (SELECT * EXCLUDE (desc_image), unnest(string_split({clean("desc_image")}, ' ')) AS piece
          FROM {table})
    WHERE trim(piece, {WHITESPACE}) <> ''"""


def vectors_query(table: str) -> str:
    """Build a query for the captions' non-zero term frequencies as ``(id, term, tf)``."""
    return f"""
    SELECT id, term, count(*) AS tf
    FROM (SELECT id, unnest({tokens("desc_image")}) AS term FROM {table})
    JOIN vocabulary USING (term)
    GROUP BY id, term"""


def labels_query(table: str) -> str:
    """Build a query that adds each row's nearest ``cluster`` and ``sq_distance``."""
    return f"""
    WITH v AS ({vectors_query(table)}),
    lengths AS (SELECT id, sum(tf * tf) AS length FROM v GROUP BY id),
    dots AS (
        SELECT id, cluster, sum(tf * weight) AS dot FROM v JOIN weights USING (term) GROUP BY ALL
    )
    SELECT p.*, coalesce(length, 0) - 2 * coalesce(dot, 0) + norm AS sq_distance
    FROM (SELECT *, unnest((SELECT list(cluster) FROM centers)) AS cluster FROM {table}) p
    JOIN centers USING (cluster)
    LEFT JOIN lengths USING (id)
    LEFT JOIN dots USING (id, cluster)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sq_distance, cluster) = 1"""


SAMPLED = f"sampled AS ({sample_query('posts')})"

WORDS = f"{SAMPLED}, words AS ({words_query('sampled')})"

VOCABULARY = rf"""{WORDS},
vocabulary AS (
    SELECT term, count(*) AS frequency
    FROM (SELECT unnest(string_split_regex(word, '[\s\x0b]')) AS term FROM words)
    GROUP BY term
    ORDER BY frequency DESC, term
    LIMIT 262144
)"""

VECTORS = f"{VOCABULARY}, vectors AS ({vectors_query('sampled')})"

LABELED = f"""{VECTORS},
weights AS (
    SELECT cluster_no AS cluster, term, weight FROM start_centers JOIN vocabulary USING (term)
),
centers AS (
    SELECT cluster, coalesce(sum(weight * weight), 0) AS norm
    FROM (SELECT DISTINCT cluster_no AS cluster FROM start_centers)
    LEFT JOIN weights USING (cluster)
    GROUP BY cluster
),
labeled AS ({labels_query("sampled")}),
sizes AS (SELECT cluster, count(*) AS size FROM labeled GROUP BY cluster)"""

LABELED_ARRIVALS = f"""{LABELED},
arrivals AS (SELECT DISTINCT * FROM new_posts WHERE {HAS_TEXT}),
labeled_arrivals AS ({labels_query("arrivals")})"""
