"""Session settings the jobs rely on, and where durable intermediate tables go."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for day boundaries and formatting, and JSON
# objects that repeat a key parse (the last value wins), as a lenient JSON store does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only when it is unset in a
    local session a fresh folder under the system temp dir is chosen and registered; on a
    cluster that is an error, as executors would not see each other's files.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        root = conf_dir
    else:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.environ.get("TMPDIR", "/tmp")
        root = os.path.join(base, f"quarry-checkpoints-{uuid.uuid4().hex[:12]}")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions refuse to change core settings at run time; the context's
            # checkpoint directory below is what the jobs use.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one written table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Writes ``df`` as a Parquet table under the checkpoint folder and returns a
    DataFrame reading it back.

    For intermediate results that several branches of one plan read: they are computed
    once (a single write job), and a lost executor re-reads the files instead of
    recomputing the lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
