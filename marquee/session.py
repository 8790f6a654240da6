"""Session and shared-folder helpers.

Jobs that write tables (index tables, cursors, quarantine, stream state) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
unless the caller names an output folder. The setting is read from the
session; only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session configured like the cluster: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, which is
    also registered as its checkpoint folder. A cluster session without it
    is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the cluster reads it from.

    A path without a scheme resolves against the cluster's default file
    system, which need not be the driver's local disk.
    """
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (none when it does not exist)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _delete(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


#: How tables of documents and links are written: their ids and repeated keys take about half the space of the default.
TABLE_OPTIONS = {"compression": "zstd"}


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job run: ``out_dir`` or a new folder in the shared root."""
    if out_dir:
        return out_dir.rstrip("/")
    return os.path.join(checkpoint_root(spark), "marquee", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "table"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, computes the plan a single
    time, and gives every later action the same rows even while the source
    changes. The table survives lost executors, unlike cached blocks.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "marquee", "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**TABLE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


class ScratchTables:
    """Write-once tables that live for one unit of work (a sync cycle, a
    micro-batch) and are removed when it ends.

    Only folders created through this object are removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = os.path.join(checkpoint_root(spark), "marquee", "scratch", f"{name}-{uuid.uuid4().hex}")
        self.created: list[str] = []

    def materialize(self, df, name: str = "table"):
        path = os.path.join(self.root, f"{name}-{len(self.created)}")
        df.write.options(**TABLE_OPTIONS).parquet(path)
        self.created.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc) -> None:
        for path in self.created + [self.root]:
            _delete(self.spark, path)
