"""Session helpers: a tuned local builder and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app: str = "ledgerlark", master: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the UI off."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    Jobs write table versions, stream checkpoints and lineage cuts below it.
    A local session without the setting gets a new temporary folder; on a
    cluster other machines could not read that, so the setting is required.
    """
    path, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not context.getCheckpointDir():
        if not path and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="ledgerlark-"))
    return (path or context.getCheckpointDir()).rstrip("/")
