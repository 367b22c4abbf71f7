"""Session helpers: UTC time handling, table loading and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; day and month boundaries depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` stored under ``root``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session (or the context's checkpoint folder).
    Only on a local master with neither, a fresh folder is created and made the
    context's checkpoint folder, so later calls agree.  On a cluster the setting
    is required, because executors must see the same files.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
        path = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return plain_path(path)


def plain_path(path: str) -> str:
    """A ``file:`` URI as a plain path, which both Spark and Python file I/O accept;
    other URIs (HDFS, object stores) pass unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one job's output."""
    return os.path.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Run ``df`` once and return its rows as a table in the shared folder, so that reading them
    again repeats neither the work nor its effects."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (``mapInArrow``) need the package there.
    When the shared folder is a mounted path, a zip of the package is placed in
    it and added with ``addPyFile``; on object stores or HDFS the package is
    expected to be installed with the application (``--py-files`` or an
    environment), and nothing is shipped.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = shared_folder(spark)
    if "://" in folder:
        _SHIPPED.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, f"gridloom-{uuid.uuid4().hex}.zip")
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(target, "w") as z:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
