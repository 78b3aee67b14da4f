"""Session settings and the shared scratch folder.

Every job that needs to cut lineage or keep an intermediate result writes it
under the folder the cluster names in ``spark.checkpoint.dir``: a shared file
system that survives the loss of an executor.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes, splits skewed shuffle partitions and coalesces small ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "saldo",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without one gets a fresh local folder only when it runs in
    local mode (a single machine, as in tests); on a cluster this raises,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="saldo-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for ``name``."""
    return f"{checkpoint_root(spark)}/saldo/{name}-{uuid.uuid4().hex[:12]}"


# Removes a query's shuffle files once it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that the innermost block of passing_tables() stored.
_passing: list[list[str]] = []


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the
    real size, so that a join broadcasts the table only if it is small.
    ``keep`` lets the table outlive a block of :func:`passing_tables`.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if _passing and not keep:
        _passing[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables stored in this block are removed at its end, and shuffle files as
    soon as a query has ended.  What leaves the block must be stored with
    ``keep``, or not depend on those tables."""
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    _passing.append([])
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)
        for path in _passing.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
