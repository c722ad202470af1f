"""Session settings and shared folders.

All times in the data are UTC, so the session time zone is pinned to UTC.
Intermediate tables that cut lineage go to the cluster's checkpoint folder
(`spark.checkpoint.dir`). Set `rasterfold.work.dir` to a lasting folder to keep
what jobs write, and to let each run continue from the one before. Without it,
outputs go below the checkpoint folder and every run starts from its inputs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "rasterfold.work.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the library relies on and make sure a checkpoint folder is known."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; a fresh one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rasterfold-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs (state versions, catalogs, GeoJSON)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/rasterfold-work"


def lasting_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder that all runs of job `name` over the tables under `root` share."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def job_dir(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder of a job where a work folder is set, else a new one."""
    return lasting_dir(spark, name, root) if spark.conf.get(WORK_DIR_CONF, None) else new_run_dir(spark, name)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one run of job `name`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
