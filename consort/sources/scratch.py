"""Materialize intermediate data in shared storage so that it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from consort.session import session_settings
from consort.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a completed query's shuffle files stay on the executors until the next garbage
# collection and accumulate across consecutive stages.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths written by ``staged`` within this thread's innermost ``chain_of_stages`` block.
_chain_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_chain")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, initializing it if needed.

    Local sessions fall back to a temporary directory. On a cluster, other nodes could not access
    that directory, so one must be configured explicitly.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="consort-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in plans that read them multiple times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports
    predicate pushdown and column pruning. Prefer it for truncating lineage in loops.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    _chain_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def chain_of_stages() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Manage scratch data for a pipeline in which each stage depends only on the previous one.

    Yields:
        A function that calls ``staged`` and then deletes all other tables staged within the
        block. Data that existed before the block is left untouched.
    """
    scratch_paths: list[str] = []

    def stage_and_clean_up(rows: DataFrame, label: str) -> DataFrame:
        result = staged(rows, label)
        while len(scratch_paths) > 1:
            Folder(rows.sparkSession, scratch_paths.pop(0)).remove()
        return result

    token = _chain_scratch_paths.set(scratch_paths)
    try:
        yield stage_and_clean_up
    finally:
        _chain_scratch_paths.reset(token)
        _chain_scratch_paths.get([]).extend(scratch_paths)
