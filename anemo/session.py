"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Payload times carry no zone marker and devices send UTC; parsing,
    ``to_date`` and formatting all follow the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints and intermediate tables must live on storage that every
    executor and a restarted driver can reach, so the folder comes from the
    cluster's setting.  Only a local-mode session without the setting gets a
    private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a shared folder "
                "for stream checkpoints and job outputs"
            )
        root = tempfile.mkdtemp(prefix="anemo-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for table names created by one run."""
    return uuid.uuid4().hex[:8]
