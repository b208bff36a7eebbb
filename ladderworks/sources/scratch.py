"""Checkpointing, staging and caching of intermediate results. All three tolerate executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ladderworks.session import is_local_mode
from ladderworks.sources.files import FORMAT_OPTIONS, OwnPath, new_folder_path

log = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[OwnPath]] = ContextVar("staged_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ladderworks-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnPath:
    """Return a unique path in the shared scratch directory that the caller owns and can delete."""
    return new_folder_path(spark, _get_scratch_root(spark), f"{prefix}-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory as a string."""
    return new_scratch_folder(spark, prefix).path


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage with a reliable checkpoint."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, target_dir: OwnPath | None = None, dense: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back.

    This costs slightly more to write than :func:`checkpoint_rows`, but enables column pruning and gives Spark accurate
    size statistics. If the result is under the broadcast threshold, a large table joined with it is not shuffled.

    The files are deleted when the enclosing :func:`scratch_scope` exits, unless the caller provides ``target_dir``.
    ``dense`` uses the same compression as published tables, which is worthwhile for rows that consist mostly of ids.
    """
    if target_dir is None:
        target_dir = new_scratch_folder(rows.sparkSession, "stage")
        _staged_in_scope.get([]).append(target_dir)
    rows.write.options(**(FORMAT_OPTIONS["parquet"] if dense else {})).parquet(
        target_dir.path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(target_dir.path)


def stage_with_metrics(
    rows: DataFrame,
    target_dir: OwnPath | None = None,
    dense: bool = False,
    **aggregates: str,
) -> tuple[DataFrame, dict]:
    """:func:`stage` the rows and return them with the SQL ``aggregates`` observed during the write.

    This needs no extra Spark job. Only tasks whose output is committed report metrics, so retries do not double-count.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *[expr(aggregate).alias(name) for name, aggregate in aggregates.items()],
    )
    return stage(observed_df, target_dir, dense), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data staged within a block or decorated function when it exits, even on failure."""
    staged_folders = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            with tidying(folder.path):
                folder.remove()


@contextmanager
def tidying(path: str) -> Iterator[None]:
    """Log and suppress cleanup errors so that they neither fail completed work nor mask an earlier exception."""
    try:
        yield
    except (OSError, Py4JError) as error:
        log.warning("Storage under %s was not freed: %s", path, error)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block, preserving lineage and partitioning."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
