"""Session settings, the shared output folder and table writes.

Jobs write their tables under one shared folder. It is taken from the
session: ``spark.loadline.workspace`` when set, else the folder named by
``spark.checkpoint.dir``. Only when neither is set (a local run or a test)
is a fresh folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC instants; pin the session zone so date parts agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="loadline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for tables derived from the dataset at ``root``.

    Each input dataset gets its own namespace so runs over different inputs
    never overwrite each other's tables.
    """
    base = spark.conf.get("spark.loadline.workspace", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "tables")
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([base.rstrip("/"), key, *parts])


def run_folder(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder of its own for the tables of one run, so that the results of earlier runs stay readable."""
    return workspace(spark, root, *parts, uuid.uuid4().hex)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` and return the stored table, cutting the lineage."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)
