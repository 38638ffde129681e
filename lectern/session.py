"""Session helpers: building a session, where jobs write, and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a job may read from the session.
OUTPUT_DIR_CONF = "spark.lectern.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lectern", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_DIR_CONF)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish tables.

    Taken from ``spark.lectern.outputDir``; otherwise a ``lectern-output``
    folder beside the checkpoint folder, otherwise under the warehouse folder.
    All three are shared storage on a cluster.
    """
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    configured = _conf(spark, CHECKPOINT_DIR_CONF)
    if configured:
        return configured.rstrip("/") + "/lectern-output"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/lectern-output"


def source_tag(data_dir: str) -> str:
    """Short stable name for a source folder, so results of different sources never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in shared storage and read it back."""
    spark = df.sparkSession
    root = (_conf(spark, CHECKPOINT_DIR_CONF) or output_root(spark)).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that several results read.

    With a checkpoint folder the frame is checkpointed (lineage cut, survives
    executor loss); otherwise it is persisted to memory and disk, and lost
    blocks are recomputed from the source.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release(*frames: DataFrame) -> None:
    """Drop cached copies made by ``reuse`` once their results are written."""
    for df in frames:
        if df.is_cached:
            df.unpersist()
