"""Spark session helpers.

Jobs use whatever session the caller gives them.  ``local_session`` builds a
session suitable for local runs and tests; ``checkpoint_root`` finds the
shared folder the cluster names in ``spark.checkpoint.dir``, and only when
that setting is absent falls back to a folder the caller provides.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "iocpulse") -> SparkSession:
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext).  When neither is set, `fallback` is used
    and registered as the context's checkpoint folder; tests pass a scratch
    folder here.  Raises when nothing is available, rather than guessing a
    machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if fallback is None and spark.sparkContext.master.startswith("local"):
            # A single-machine session has no shared storage to name; its own scratch folder serves.
            fallback = tempfile.mkdtemp(prefix="iocpulse-")
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
        root = fallback
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str, fallback: str | None = None) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate tables."""
    return os.path.join(checkpoint_root(spark, fallback), f"{purpose}-{uuid.uuid4().hex[:12]}")
