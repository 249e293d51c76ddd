"""Spark session settings and the shared working folder for job outputs.

Jobs that write (bar tables, rejects, snapshots, commit logs) put their output
under the folder named by ``spark.checkpoint.dir``, the same shared location a
cluster uses for reliable checkpoints.  A local session without that setting
gets a fresh temporary folder; a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, adaptive execution with skew
# handling, wall-clock timestamps without a zone and a pinned session zone.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "candela",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings of :data:`SESSION_DEFAULTS` to a running session."""
    for k, v in SESSION_DEFAULTS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
            )
        root = tempfile.mkdtemp(prefix="candela-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
