"""Working storage that outlives any executor: the folder named in ``spark.checkpoint.dir``."""

import io
import re
import tempfile
import uuid
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from postlens.sources import files

ARCHIVE = "postlens.zip"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="postlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that multiple steps can read it without recomputing it."""
    get_checkpoint_folder(df.sparkSession)
    ship_package(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, unless ``--py-files`` or an earlier call has done so."""
    sc = spark.sparkContext
    if ARCHIVE in sc._python_includes:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_folder(spark, "code")
    files.write_bytes(spark, f"{folder}/{ARCHIVE}", buffer.getvalue())
    files.delete_on_exit(spark, folder)
    sc.addPyFile(f"{folder}/{ARCHIVE}")
