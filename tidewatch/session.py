"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables, quarantines or streaming checkpoints place them below the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
and Spark runs in local mode does :func:`work_root` choose a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "tidewatch", **conf: str) -> SparkSession:
    """Build (or reuse) a local session configured as the jobs expect: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Fall back from whole-stage code generation before a generated method grows past
        # what the JVM compiles (8000 bytes of bytecode); wide decoders otherwise run in
        # the bytecode interpreter.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the master is
    local, a private folder is created and registered as the checkpoint folder; on a
    cluster an unset folder is an error, because a machine-local path would not survive
    the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running jobs on {master}")
    root = tempfile.mkdtemp(prefix="tidewatch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    path = f"{work_root(spark)}/tidewatch/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
