"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that write tables or models (ingestion, processed table, production model,
streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder: when
the setting is missing it raises, and callers (tests, local runs) set it first.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "quintal", shuffle_partitions: int = 8, **conf) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master.startswith("local"):
        # In local mode the driver JVM runs every task; give it room for tree fits.
        builder = builder.config("spark.driver.memory", conf.pop("spark.driver.memory", "16g"))
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder itself is used (not the per-context subfolder Spark
    creates inside it), so stream checkpoints, published models and stored fits
    survive a restart of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's tables, models or stream state."""
    root = checkpoint_root(spark)
    return posixpath.join(root.rstrip("/"), "quintal", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new path for each run, so a later run leaves the files of earlier results alone."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it, for tasks that read files themselves."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))
