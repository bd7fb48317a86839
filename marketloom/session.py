"""Session construction and the shared work folder.

Jobs that materialise tables (merged bars, stream sinks, quarantine tables)
write below the cluster's checkpoint folder, read from ``spark.checkpoint.dir``.
A folder is created only for local sessions that have none configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "marketloom",
    advisory_partition_bytes: str = "128m",
    max_partition_bytes: str = "256m",
) -> SparkSession:
    """A session configured the way every job here expects: UTC, ANSI, AQE on.

    ``shuffle_partitions`` is the starting shuffle width; adaptive execution
    coalesces it towards ``advisory_partition_bytes`` per partition and splits
    skewed join partitions, so set it high enough for the largest shuffle
    (about its bytes over the advisory size). ``max_partition_bytes`` sizes
    scan splits.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_by_value(module) -> None:
    """Pickle a module's functions by value so Python workers need not import the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh folder is
    created and registered; a cluster session without the setting is an error,
    because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="marketloom-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path below the shared checkpoint folder for one job's outputs."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    return os.path.join(root, "marketloom", *leaf)


def stored_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the jobs over the tables in ``root`` keep the table ``name`` from one run to the next."""
    return work_path(spark, "stored", hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16], name, unique=False)
