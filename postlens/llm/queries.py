"""Queries that run each corpus operator on a data directory's full tables, with a row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.decontamination import find_leaks
from postlens.llm.language import LanguageModel
from postlens.llm.lines import drop_repeated_lines
from postlens.llm.mixing import Mixture, mix_sources, round_robin_weights
from postlens.llm.quality import QualityModel
from postlens.llm.search import find_nearest_codes, sign_code
from postlens.llm.secrets import BASE_RULE_NAMES, find_secrets
from postlens.llm.sharding import assign_shards, row_bytes
from postlens.llm.simhash import find_near_duplicate_groups
from postlens.llm.substrings import drop_repeated_passages
from postlens.llm.training import assign_fold
from postlens.queries import inputs

QUALITY_THRESHOLD = 0.3
SHARDS = 40

# Vectors whose id is a multiple of this value are used as queries.
QUERY_INTERVAL = 100

# DuckDB reference query for repeated_passages that enumerates every window.
REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs
), windows AS (
    SELECT doc_id, position, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position
                     ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), removed AS (
    SELECT DISTINCT doc_id, position + unnest(range(35)) AS position
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM placed ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table from the data directory."""
    return inputs.read(spark, data_dir, table)


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Mix sources with round-robin weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mix_sources(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on ``labels`` with 20% held out."""
    docs = read(spark, data_dir)
    is_held_out = assign_fold(F.col("doc_id"), 5).eqNullSafe(0)
    model = QualityModel.fit(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(docs.text).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return build_standard_mix(read(spark, data_dir)).usage()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` column with 25% held out."""
    docs = read(spark, data_dir).withColumn(
        "held_out", assign_fold(F.col("doc_id"), 4).eqNullSafe(2)
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 40 byte-balanced shards.

    ``grown_shard`` is always null. It applies to layouts that can add a shard in place, which a
    byte-balanced layout cannot.
    """
    metrics = {"size": row_bytes(F.col("text")), "text_crc32": F.crc32("text")}
    return assign_shards(read(spark, data_dir).withColumns(metrics), SHARDS).select(
        "doc_id",
        *metrics,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in repeated 35-word windows and hash the remaining text."""
    normalised_text = F.btrim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[^\S ]", " ")
    )
    deduplicated = drop_repeated_passages(read(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines (exact or within two edits) removed."""
    return drop_repeated_lines(read(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Hamming distance on sign bits."""
    vectors = read(spark, data_dir, "embeddings")
    codes = vectors.select(
        vectors.vec_id.alias("id"), sign_code(vectors.embedding).alias("code")
    )
    return find_nearest_codes(codes, codes.filter(F.col("id") % QUERY_INTERVAL == 0))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    findings = read(spark, data_dir).select(
        "doc_id", find_secrets(F.col("text")).alias("found")
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_RULE_NAMES
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_RULE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items and list the matches as ``item:edits``."""
    annotated_docs = find_leaks(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    labels = F.transform(
        "leaks", lambda leak: F.format_string("%s:%d", leak.item_id, leak.edits)
    )
    return annotated_docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(labels, ",").alias("items"),
    )
