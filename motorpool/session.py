"""Session helpers: a local builder for scripts and tests, and shared scratch folders.

Jobs that must cut lineage (dense ids, iterative admission) checkpoint into the folder the
cluster names in ``spark.checkpoint.dir``.  The library never picks a machine-local
folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app: str = "motorpool") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, purpose: str, out_dir: str | None = None) -> str:
    """Where a job writes its tables: ``out_dir`` when given, else a new scratch folder."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get("spark.motorpool.output.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    return scratch_folder(spark, purpose)


def cut_lineage(df):
    """Materialize ``df`` into the checkpoint folder and return the checkpointed frame.

    The frame is persisted first so that the checkpoint write reads the cached blocks
    instead of recomputing the plan, then unpersisted once the files exist.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
