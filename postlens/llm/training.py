"""Size-bounded stratified sampling of labeled text for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import materialize_table

SAMPLE_ROWS_PER_LABEL = 1_000
SAMPLE_BYTES = 32 << 20

# Models store weights per label, so label columns with higher cardinality are rejected.
MAX_LABELS = 256


@dataclass(frozen=True)
class Examples:
    """A label's sampled texts, in random order, and its total number of distinct texts."""

    texts: list[str]
    population: int


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the document id as a string. A null id gives a null fold."""
    return F.crc32(doc_id.cast("string")) % num_folds


def sample_examples(
    docs: DataFrame,
    label_col: str,
    labels_df: DataFrame | None = None,
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
    max_bytes: int = SAMPLE_BYTES,
) -> dict[object, Examples]:
    """Sample up to ``rows_per_label`` distinct, untruncated texts per label, ordered by label.

    ``label_col`` is read from ``docs``, or from ``labels_df`` joined on ``doc_id``. Null labels and
    null or empty texts are excluded. ``max_bytes`` is split evenly across labels, and a text that
    exceeds its label's remaining budget is skipped. Sampling is deterministic, based on text hashes.
    """
    text_hash = F.xxhash64("text").alias("draw")
    metadata_cols = [text_hash, F.octet_length("text").alias("bytes")]
    if labels_df is None:
        candidates = docs.select(F.col(label_col).alias("label"), *metadata_cols)
    else:
        doc_labels = labels_df.select(
            "doc_id", F.col(label_col).alias("label")
        ).distinct()
        candidates = (
            docs.select("doc_id", *metadata_cols)
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
    candidates = materialize_table(
        candidates.filter("label IS NOT NULL AND bytes > 0").distinct(), "examples"
    )

    label_counts = dict(
        candidates.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    hashes_by_label = {label: [] for label in sorted(label_counts)}
    remaining_bytes = dict.fromkeys(
        hashes_by_label, max_bytes // max(len(hashes_by_label), 1)
    )
    for row in sorted(
        _filter_lowest_draws(candidates, label_counts, rows_per_label).collect()
    ):
        if (
            len(hashes_by_label[row.label]) < rows_per_label
            and row.bytes <= remaining_bytes[row.label]
        ):
            remaining_bytes[row.label] -= row.bytes
            hashes_by_label[row.label].append(row.draw)

    sampled_hashes = pa.array(
        [h for hashes in hashes_by_label.values() for h in hashes], pa.int64()
    )
    hashes_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"draw": sampled_hashes}))
    )
    text_by_hash = dict(
        docs.select(text_hash, "text")
        .join(hashes_df, "draw", "left_semi")
        .distinct()
        .collect()
    )
    return {
        label: Examples([text_by_hash[h] for h in hashes], label_counts[label])
        for label, hashes in hashes_by_label.items()
        if hashes
    }


def _filter_lowest_draws(
    candidates: DataFrame, label_counts: dict, sample_size: int
) -> DataFrame:
    """Keep roughly the ``2 * sample_size`` lowest hashes per label, by threshold to avoid a sort."""
    fraction = F.when(F.isnull("label"), 0.0)
    for label, count in label_counts.items():
        fraction = fraction.when(
            F.col("label") == label, (2 * sample_size + 100) / count
        )
    return candidates.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
