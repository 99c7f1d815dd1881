"""Session helpers: a local session for command-line runs and tests, and the
shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "playerlens") -> SparkSession:
    """A local session: UTC, AQE on, UI off, no Python call-site capture
    (it costs a JVM round trip per column expression while plans are built)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", os.environ.get("PLAYERLENS_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables, stream checkpoints and lineage cuts go below it, so they
    survive the loss of any executor. A local-mode session without one gets
    a fresh folder of its own; on a cluster a missing setting is an error,
    since a machine-local folder would not survive an executor loss.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        d = tempfile.mkdtemp(prefix="playerlens-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/playerlens/{job}/{uuid.uuid4().hex[:12]}"


def together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that don't depend on each other at the same time, so that one
    uses the cores that the last tasks of another leave idle. All are awaited,
    also if one fails; its error is then raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
