"""Session settings and the shared working folder.

Jobs that write intermediate or published tables need a folder every executor
can reach. That folder is the cluster's ``spark.checkpoint.dir``; it is read
from the session and never replaced by a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time and runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions, converting a
# join to broadcast only once the measured side is small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "meteolake", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.getCheckpointDir`` reports it once the context has applied
    the setting; otherwise the configured value is used. A missing setting is
    an error: a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/meteolake/{purpose}-{uuid.uuid4().hex[:12]}"
