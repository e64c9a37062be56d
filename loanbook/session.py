"""Session settings the jobs rely on: the shared work folder and checkpoints.

Jobs that write (loads, quarantine, stream sinks, models) put their output
under one shared folder. That folder is read from the session:

- ``loanbook.work.dir`` when set, else
- ``spark.checkpoint.dir``, the cluster's shared checkpoint folder.

Only a session running on a ``local`` master may fall back to a fresh
folder of its own; a cluster job without either setting fails fast rather
than writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "loanbook.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for ``DataFrame.checkpoint``."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="loanbook-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """The shared folder under which jobs place their outputs."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/loanbook"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def build_session(app_name: str = "loanbook", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and shuffles from measured sizes: it turns a join into
    a broadcast only when the measured side is below the threshold, coalesces
    small shuffle partitions and splits skewed ones. Streaming state lives in
    RocksDB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streaming de-duplication keeps every key seen; RocksDB holds that
        # state on local disk instead of the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loanbook`` importable in Python workers (for pandas-based operators).

    Zips the installed package once per application and distributes it with
    ``addPyFile``, which adds it to every executor's path.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="loanbook-pkg-")
    archive = os.path.join(staging, "loanbook.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
