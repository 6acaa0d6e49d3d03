"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealcast.errors import ConfigurationError
from dealcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stored as a SparkContext local property so that a job's concurrent threads inherit its scope.
_SCOPE_PROPERTY = "dealcast.scratchScope"

logger = logging.getLogger(__name__)
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which MLlib also uses for checkpoints.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.split("[")[0] != "local":
                raise ConfigurationError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="dealcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    The copy survives executor loss, truncates the lineage, allows column pruning in later reads,
    and gives Spark accurate size statistics for choosing a join strategy. It is deleted when the
    enclosing :func:`scratch_scope` ends, or on application exit if there is none.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block and optionally partitioned."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder, partition_by)
    finally:
        files.remove_temporary_folder(rows.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete every table materialized inside the ``with`` block when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = create_scratch_folder(spark)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        files.remove_temporary_folder(spark, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step,
    rather than the sum of all steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder with the same lifetime as a materialized table."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(
        spark
    )
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
