"""Session helpers: settings that suit phenotype workloads, and a lineage-cutting checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI casts (a bad cell fails instead of silently becoming NULL),
# wall-clock timestamps without zones, and adaptive execution for skew and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The folder that local sessions without the setting share.
_own_folders: list[str] = []


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app_name: str = "cohortkit", driver_memory: str = "8g"
) -> SparkSession:
    """A local session for tests and single-machine runs (in local mode the driver heap is all the
    memory Spark has, so it is sized explicitly)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session without the setting
    gets a fresh folder of its own, so tests and single-machine runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if not _own_folders:
        _own_folders.append(tempfile.mkdtemp(prefix="cohortkit-ckpt-"))
    spark.sparkContext.setCheckpointDir(_own_folders[0])
    return _own_folders[0]
