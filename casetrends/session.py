"""Where jobs keep the files they write when the caller names no folder.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the loss
of an executor. Only when the session names none (a local test session) is a
fresh folder under the system temporary directory taken and set; a cluster
session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work files.

    A local session without one gets a fresh temporary folder; any other
    session must name a shared folder, since executors on other machines could
    not read a folder local to the driver.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="casetrends-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, under the shared root."""
    return f"{checkpoint_root(spark)}/casetrends/{name}/{uuid.uuid4().hex}"


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]):
    """Applies SQL settings for the actions run inside the block, then restores them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextmanager
def persisted(df: DataFrame):
    """``df`` kept on the executors (memory, then local disk) for the block.

    What is read in several passes, such as landed lines and the rows parsed from them,
    is computed once. A lost executor's blocks are recomputed.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


# Binding case files yields one expression per declared column under several
# aliases; inferring constraints over such a plan grows without bound once a join
# sits above it, so jobs that join bound lines turn the inference off.
WIDE_PLAN_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}


# Case rows compress to a few bytes each, so a split of the usual size holds millions of
# them, and a task that groups or shuffles whole rows keeps these in memory.
_SPLIT_BYTES = 16 * 1024 * 1024
_ROWS_PER_TASK = 250_000


def wide_row_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """SQL settings that bound the case rows in one task, however many ``n_rows`` are."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // _ROWS_PER_TASK))
    return {"spark.sql.files.maxPartitionBytes": str(_SPLIT_BYTES), "spark.sql.shuffle.partitions": str(partitions)}


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Makes ``package`` (casetrends by default) importable by the Python workers.

    Jobs that run Python in tasks (file and archive reading, file writing)
    pickle functions by reference to their module. When the package is not
    installed on the executors, it is zipped once per Spark context and added
    with ``addPyFile``, which is how Spark distributes an application's code.
    """
    import importlib
    import os
    import zipfile

    if package is None:
        package = importlib.import_module(__name__.split(".")[0])
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    key = (id(spark.sparkContext), pkg_dir)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    if "site-packages" in pkg_dir.split(os.sep) or "dist-packages" in pkg_dir.split(os.sep):
        return
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="casetrends-code-"), f"{os.path.basename(pkg_dir)}.zip")
    with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for here, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(here, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(out)
