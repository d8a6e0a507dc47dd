"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vendaval.session import once_per_application
from vendaval.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_intermediate_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "passing_steps", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_get_application_folder(_get_scratch_root(spark))}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes nondeterministic values, enables downstream column
    pruning, and gives the optimizer accurate size statistics. `options` are passed to Spark's
    Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, "step")
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(SharedPath(df.sparkSession, path))
        tracked_paths[-1].make_own_folder()
    writer = df.write.option(SUCCESS_MARKER_OPTION, False).options(**(options or {}))
    writer.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    build: Callable[[], DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Store the result of `build`, then delete the intermediate results it materialized."""
    token = _intermediate_paths.set(tracked_paths := [])
    try:
        result_df = build()
    finally:
        _intermediate_paths.reset(token)
    stored_df = store(result_df)
    for path in tracked_paths:
        path.remove_if_own()
    return stored_df


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` while it is written to several tables. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@once_per_application
def _get_application_folder(shared_folder: str) -> str:
    folder = f"{shared_folder}/vendaval-{uuid4().hex}"
    SharedPath(SparkSession.active(), folder).make_temporary_folder()
    return folder
