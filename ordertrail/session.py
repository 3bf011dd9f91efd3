"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ordertrail", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on.

    Dates carry no time zone and the feed's landing times are UTC instants, so
    the session time zone is pinned to UTC. Adaptive execution is on so that
    shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and published tables live below it, so every executor can
    read what another one wrote. It is read from the session; the library
    never invents a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        # The context adds a per-application sub-folder; its parent is the shared folder.
        return path.rsplit("/", 1)[0]
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, from the session's setting."""
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)


def table_root(spark: SparkSession) -> str:
    """Default root for tables the jobs publish: ``<shared>/tables``."""
    return f"{shared_dir(spark)}/tables"


def fresh_path(root: str, name: str) -> str:
    """A new, unique folder below ``root`` for one write."""
    return f"{root}/{name}/{uuid.uuid4().hex}"
