"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quire",
                  driver_memory: str = "16g") -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no UI.

    ``driver_memory`` only matters in local mode, where the driver is the executor.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a local
    temporary folder: on a cluster that folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            configured = checkpoint
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/quire-{kind}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, counted: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (``limit(max_rows + 1)``), so the
    check itself never scans more than ``max_rows + 1`` rows.  Above the bound
    the DataFrame is returned unchanged and the join shuffles as usual (AQE may
    still turn it into a broadcast from runtime statistics).  ``counted`` is a
    table with at least as many rows that is cheaper to count.
    """
    if (df if counted is None else counted).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    This cuts lineage (later reads never recompute ``df``) and survives the
    loss of executors, unlike cached or locally checkpointed data.  Unlike
    ``checkpoint()``, the plan runs once: the write is the computation.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application.

    Arrow UDFs defined here are pickled by reference, so every worker must
    import ``quire``.  The package's sources are zipped on the driver and
    handed to ``addPyFile``, which serves them to every executor.  Clusters
    that already ship the package (``--py-files``) lose nothing by it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quire-package-"), "quire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
