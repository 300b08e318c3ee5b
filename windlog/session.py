"""Session set-up: UTC time zone, adaptive execution and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "windlog.local.dir"


def build_session(master: str = "local[*]", app_name: str = "windlog",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the monitoring jobs.

    ``shuffle_partitions`` stays at Spark's own setting unless given: it depends on the cluster and the data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: window bounds are printed with a literal Z."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a key stays an object; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned tables, from ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system. Only a local
    session without it gets a fresh folder of its own, which is then recorded
    in the setting so later jobs of the session use the same root.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="windlog-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
