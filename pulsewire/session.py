"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so it is never
invented here; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering, adaptive execution with skew splitting,
# and JSON parsing that accepts repeated object keys (the last one wins), as JSON
# readers commonly do.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Java leaves longer generated methods uncompiled; Spark then runs the operators one by one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app_name: str = "pulsewire",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.variant.allowDuplicateKeys", "spark.sql.codegen.hugeMethodLimit"):
        if spark.conf.get(key, None) != SESSION_SETTINGS[key]:
            spark.conf.set(key, SESSION_SETTINGS[key])
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    A local session without one gets a new temporary folder; a cluster session without one
    is an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="pulsewire-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    path = os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
