"""Session-level helpers: shared scratch locations and materializing small results.

Intermediate results that several steps reuse are cut from their lineage by writing them into
the folder the cluster names in ``spark.checkpoint.dir``: shared storage that survives the loss
of an executor. The folder is read from the session, never invented here.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables to delete at the end of each open ``passing_steps`` block, innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


class NoCheckpointDir(RuntimeError):
    """The session names no checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoCheckpointDir("set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder")
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the session's checkpoint folder.

    A local-mode session without a checkpoint folder gets a new temporary one: there the driver
    and the executors share one machine. A cluster session must name a shared folder.
    """
    if not spark.sparkContext.getCheckpointDir() and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "step", lasting: bool = False) -> DataFrame:
    """Compute ``df`` once, as a table in scratch storage, and return a frame that reads it back.

    Later steps read only the columns they need, and a lost executor costs no recomputation. Inside
    ``passing_steps`` the table goes when the block ends; a ``lasting`` one stays until an outer block ends, if there is one.
    """
    path = scratch_path(df.sparkSession, label)
    blocks = _passing.get()[: -1 if lasting else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Give back the disk space of a job's intermediate steps as soon as they have served.

    Shuffle files go once the step that needed them is written, and tables that ``materialize`` writes inside the
    block go when it ends. What is used afterwards must be written inside as ``lasting``.
    """
    made: list[str] = []
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    token = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(token)
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
