"""Session helpers: a local session for tests and tools, the checkpoint folder and tables stored in it."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "crawlsift", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small inputs (tests, benchmarks, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("CRAWLSIFT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder reliable checkpoints go to.

    Uses ``spark.checkpoint.dir`` when the session names one (on a cluster it must
    be shared storage). Only a local-mode session without that setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job on a cluster")
    folder = tempfile.mkdtemp(prefix="crawlsift-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder, and read back.

    Later jobs start from the written rows: no lineage to recompute when an
    executor is lost, the same values for every reader, and a known size, from
    which Spark chooses between broadcast and shuffled joins by itself.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
