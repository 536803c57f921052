"""Session-level settings shared by every job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "envlake.lake.root"


def use_utc(spark: SparkSession) -> None:
    """All dates, months and hours of the lake are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and written intermediates.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs
    never fall back to a machine-local temporary folder: without a shared folder they stop.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or envlake.lake.root) to a shared folder")
    return path.rstrip("/")


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the bronze, silver and gold layers written by the jobs.

    ``envlake.lake.root`` wins when set; otherwise a folder under the shared checkpoint folder.
    When ``source_dir`` is given, each folder of raw inputs gets its own lake, so that two input
    sets never mix their partitions.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None) or f"{shared_dir(spark)}/envlake-lake"
    root = root.rstrip("/")
    if source_dir is not None:
        tag = hashlib.sha1((source_dir if "://" in source_dir else os.path.abspath(source_dir)).rstrip("/").encode("utf-8")).hexdigest()[:12]
        root = f"{root}/{tag}"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write into the shared folder named by the session."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/envlake-checkpoints")
    return sc.getCheckpointDir()
