"""Session settings and the shared work folder.

Jobs that must materialise intermediate results (a guarded scrape, a written
history, a stream's checkpoint) write them under the folder the cluster names
in ``spark.checkpoint.dir``: a shared file system that survives the loss of
any executor. Only a session that runs on one machine may leave it unset; it
then gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; they matter at scale, not for results.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``, or of the context's checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        # One machine, so its own folder is shared by all there is.
        root = tempfile.mkdtemp(prefix="listpulse-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/listpulse/{purpose}-{uuid.uuid4().hex}"


def build_session(app_name: str = "listpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
