"""Session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder on their own: lineage cuts and stage outputs go
below ``spark.checkpoint.dir``, the shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: settings every job relies on: UTC dates, adaptive execution with skew handling, and
#: partition sizes that keep a task's input and shuffle blocks well inside executor memory
#: (AQE merges small shuffle partitions towards the advisory size and splits skewed ones)
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "visitlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    On a cluster the session must name a shared folder, or this raises. A local-mode
    session (one machine, where every task sees the same disk) that names none gets a
    fresh folder of its own under the system's temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="visitlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stage outputs, below the shared checkpoint folder."""
    base = spark.conf.get("spark.visitlens.workDir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/visitlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed it, and a
    result read twice afterwards is the same data both times.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_in_loop(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for tables that are joined again and again.

    A checkpoint keeps the size that Spark expected of ``df``, and a join is expected to be as
    large as the product of its sides. Over rounds of joins that number itself would fill the
    driver's memory, so here the checkpoint is made from a cached copy, whose size is known.
    """
    cached = df.persist(StorageLevel.DISK_ONLY)
    try:
        cached.count()
        return cut_lineage(cached.select("*"))
    finally:
        cached.unpersist()
