"""Session settings and the shared work folder.

Jobs that cut lineage write under the folder the cluster names in ``spark.checkpoint.dir``;
published outputs and stream progress lie in the warehouse. Only a local-mode session without that setting gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for; cluster launchers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "lakeledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when it is not configured."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lakeledger-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for outputs of one job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}"


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for outputs and stream progress that later applications find again.

    It lies in the session's warehouse, which is shared and stays, while every application
    gets a checkpoint folder of its own.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/lakeledger/{name}"


def input_key(path: str) -> str:
    """A short stable label for an input location, so outputs of different inputs never mix."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
