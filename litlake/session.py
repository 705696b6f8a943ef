"""Session helpers: building a session and finding the shared lake folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "spark.litlake.lakeRoot"


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, driver_memory: str | None = None
) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Adaptive execution coalesces small shuffle partitions, converts joins to
    broadcast only when a side's measured size is under the threshold, and
    splits skewed join partitions. ``driver_memory`` matters in local mode,
    where the driver's heap is also the executors' (Spark's default is 1g)."""
    builder = SparkSession.builder.appName("litlake")
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set. In local mode only, an unset value is
    replaced by a fresh temporary folder, as a test would do."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="litlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``spark.litlake.lakeRoot`` when set, else a
    ``litlake`` folder inside the shared checkpoint folder."""
    configured = spark.conf.get(LAKE_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/litlake"


def new_run_id() -> str:
    """A sortable, unique run id: UTC time to the microsecond plus a suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"
