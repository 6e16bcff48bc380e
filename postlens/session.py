"""SparkSession setup for the command-line jobs. Library users supply their own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Vocabularies and MLlib's cached vectors are serialized as objects, which Kryo does faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # A micro-batch overflows the default 100-entry codegen cache, preventing reuse across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "postlens") -> SparkSession.Builder:
    """Return a builder with recommended settings. ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
