"""Session helpers: the shared work folder, run folders, size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count a lookup side may have before we stop broadcasting it.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or outputs (and cut lineage) put them there, never
    on a machine-local path. Only a local-mode session without the setting (a test or a laptop)
    gets a scratch folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        conf = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tillroll-runs/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; above the bound leave the join to a shuffle.

    Used for lookup sides such as the daily rate table, whose size is bounded by the number of
    calendar days but is still checked before every broadcast.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def gather_equal_rows(df: DataFrame, parts: int = 16) -> DataFrame:
    """``df`` with equal rows in one partition, and ``parts`` partitions for each that it had.

    Grouping by all columns then needs memory for a small share of the rows in each task, however many rows
    a file holds or the table has.
    """
    return df.repartition(parts * df.rdd.getNumPartitions(), *[F.col(f"`{c}`") for c in df.columns])


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path`` (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly inside ``path``."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "tillroll") -> None:
    """Make a local package importable by Python workers (``addPyFile`` of a zip, once per app).

    Needed only where Python runs inside tasks (pandas functions); an installed package is left alone.
    """
    import importlib
    import os
    import shutil

    mod = importlib.import_module(package)
    pkg_dir = os.path.dirname(os.path.abspath(mod.__file__))
    if "site-packages" in pkg_dir:
        return
    key = (spark.sparkContext.applicationId, package)
    if key in _SHIPPED:
        return
    out = tempfile.mkdtemp(prefix=f"{package}-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, package), "zip", os.path.dirname(pkg_dir), package)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
