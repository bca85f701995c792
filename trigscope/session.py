"""Session construction and shared output folders."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.trigscope.outputDir"


def local_session(app: str = "trigscope", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    when it is unset and the master is local (a single machine, as in tests) is a
    private temporary folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="trigscope-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.trigscope.outputDir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/trigscope-output"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite a folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
