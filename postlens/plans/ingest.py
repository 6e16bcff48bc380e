"""Ingestion job that parses raw export lines into a typed posts table and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import top_per_group
from postlens.sources.exports import parse_lines
from postlens.sources.stores import Store
from postlens.workspace import materialize

LOADED = "loaded"
SUPERSEDED = "superseded"


def load_exports(store: Store, lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, payload)`` rows and overwrite ``posts`` and ``quarantine``.

    Valid lines are deduplicated by post ID: the last is loaded and the rest are marked superseded.
    Returns each line's ``status``, with the post columns populated for loaded lines.
    """
    invalid_payload = F.when(F.isnotnull("fault"), F.col("payload"))
    parsed = materialize(parse_lines(lines).withColumn("payload", invalid_payload))
    valid = parsed.filter(F.isnull("fault")).select("line_id", "post.*")
    deduplicated = materialize(
        top_per_group(valid, ["id"], [F.desc("line_id")], 1).drop("rank")
    )
    rejected = parsed.filter(F.isnotnull("fault"))

    store.overwrite("posts", deduplicated.drop("line_id"))
    store.overwrite(
        "quarantine", rejected.selectExpr("line_id", "payload", "fault AS status")
    )

    status = F.coalesce("fault", F.when(F.isnull("id"), SUPERSEDED).otherwise(LOADED))
    line_results = parsed.select("line_id", "fault").join(
        deduplicated, "line_id", "left"
    )
    return line_results.withColumn("fault", status).withColumnRenamed("fault", "status")
