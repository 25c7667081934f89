"""Session settings every job relies on, and the shared storage root."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.storepulse.lake"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure a checkpoint folder is known.

    All event times are UTC instants; dates are UTC calendar days.  The
    checkpoint folder is read from ``spark.checkpoint.dir``; only when the
    session has none (a local run or a test) is a private folder created.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    checkpoint_root(spark)
    return spark


FALLBACK_CONF = "spark.storepulse.checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name one that all its machines share.  Only a session that
    runs on a single machine may leave it unset: then a private folder is
    created once and remembered in ``spark.storepulse.checkpoints``.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get(FALLBACK_CONF, None) or (current.get() if current.isDefined() else None)
    if not root:
        if re.fullmatch(r"local(\[[^\]]*\])?", sc.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="storepulse-checkpoints-")
        spark.conf.set(FALLBACK_CONF, root)
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def lake_root(spark: SparkSession) -> str:
    """Folder that holds Bronze, Silver and Gold tables written by the jobs.

    ``spark.storepulse.lake`` wins when set; otherwise the tables live in a
    ``lake`` folder beside the checkpoints, which a cluster keeps on shared
    storage.
    """
    root = spark.conf.get(LAKE_CONF, None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark).rstrip('/')}/lake"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new path under the lake for one run of a job; Spark's writers create it."""
    return f"{lake_root(spark)}/{name}-{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """Where tables of jobs lie that go on where their last run ended.

    That is one place in the lake that ``spark.storepulse.lake`` names.  Without
    this setting, nothing is kept for later runs: each has a folder of its own.
    """
    return f"{lake_root(spark)}/{name}" if spark.conf.get(LAKE_CONF, None) else run_folder(spark, name)
