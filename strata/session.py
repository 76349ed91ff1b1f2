"""Session settings and the run-scoped work area."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes, skewed join
# partitions are split, and all times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "strata", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor. It is never set here: a cluster
    names it, and tests set it when it is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for tables and checkpoints")
    return root.rstrip("/")


_OWNED_ROOTS: set[str] = set()


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job.

    The folder is remembered as made by this process, so that retention and
    clean-up steps may remove files below it (and nowhere else).
    """
    root = f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
    _OWNED_ROOTS.add(root)
    return root


def made_by_this_run(path: str) -> bool:
    """Whether a path lies below a run root this process created."""
    plain = path.removeprefix("file:")
    return any(plain == r.removeprefix("file:") or plain.startswith(r.removeprefix("file:").rstrip("/") + "/")
               for r in _OWNED_ROOTS)
