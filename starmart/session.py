"""Session helpers: where durable intermediate data goes.

Jobs that must cut lineage (dense key numbering, streaming state, staged
warehouse versions) write to the folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage, so it is read from the
session and never invented there. Only a local-mode session without a
setting gets a fresh private folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import delete_folder

_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext handle (remote clients)
        sc = None
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir()
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoint-"))
        return sc.getCheckpointDir()
    if configured:
        return configured
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage before running jobs")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def intermediate_path(spark: SparkSession, purpose: str) -> str:
    """A :func:`scratch_path` that is deleted at the end of :func:`intermediate_tables`, if the call is made inside."""
    path = scratch_path(spark, purpose)
    made = _intermediate.get()
    if made is not None:
        made.append(path)
    return path


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint but runs the plan a single
    time, and later reads scan only the columns they need. The files stay in
    the checkpoint folder, which the cluster's operators clean up, unless the
    call is made inside :func:`intermediate_tables`. ``options`` are those of the Parquet writer.
    """
    path = intermediate_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`materialize` and others write to an :func:`intermediate_path` inside the block when it ends.

    For jobs whose results are all published by then.
    """
    token = _intermediate.set([])
    try:
        yield
    finally:
        made = _intermediate.get()
        _intermediate.reset(token)
        for path in made:
            delete_folder(spark, path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle width, used where a job sets partition counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
