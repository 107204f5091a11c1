"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.files import TemporaryFolder

_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a single-process session may leave it unset, and then works in the temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _SINGLE_PROCESS_MASTER.fullmatch(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once, write the result to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the planner accurate size statistics, so the result is broadcast only if it is small.
    `compression` overrides the session's Parquet codec.
    """
    return _materialize(
        rows, _create_temp_folder(rows.sparkSession, "rows"), compression
    )


class IterationCheckpointer:
    """Materializes the state of each loop iteration, keeping at most two in storage at a time."""

    def __init__(self):
        self._current: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` as the new state. The previous state is deleted and cannot be read."""
        folder = _create_temp_folder(rows.sparkSession, "state")
        materialized_df = _materialize(rows, folder)
        if self._current:
            self._current.discard()
        self._current = folder
        return materialized_df


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_root(spark), f"tarmac-{purpose}")


def _materialize(
    rows: DataFrame, folder: TemporaryFolder, compression: str | None = None
) -> DataFrame:
    path = f"{folder.path}/data"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
