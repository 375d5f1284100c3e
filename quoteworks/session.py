"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "quoteworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a local session configured like the cluster defaults we rely on.

    ANSI mode stays on (the Spark 4 default) because malformed numbers and
    64-bit overflow must raise instead of turning into nulls or wrapping.
    """
    builder = SparkSession.builder
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Folder every executor can reach, used for checkpoints and job output.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh temporary folder; on a cluster the setting is required,
    since a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="quoteworks-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and return a frame that
    reads it back, computing ``df`` once.

    An eager checkpoint runs the plan as it writes, so caching the rows first
    would only build and read another copy of them.  The result survives lost
    executors, since it no longer depends on the lineage.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Like :func:`cut_lineage`, for frames that are large or read often: the rows are
    kept as Parquet files, which are far smaller and faster to read than a
    checkpoint, and only the columns in use are read."""
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
