"""Session settings, object-store and broker access, and scratch space.

Nothing here starts a session on import.  ``build_session`` is for jobs that
own their process; library functions take the caller's session as given.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Broker connector for Spark 4.1 on Scala 2.13.
KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2"
# Object-store connector matching the Hadoop 3.4 client of Spark 4.1.
S3A_PACKAGE = "org.apache.hadoop:hadoop-aws:3.4.2"


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store for tables and checkpoints.

    Credentials come from the environment variables named here, never from code.
    """

    endpoint: str
    access_key_env: str = "AWS_ACCESS_KEY_ID"
    secret_key_env: str = "AWS_SECRET_ACCESS_KEY"
    path_style: bool = True
    ssl: bool = True

    def hadoop_options(self) -> dict[str, str]:
        opts = {
            "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "spark.hadoop.fs.s3a.endpoint": self.endpoint,
            "spark.hadoop.fs.s3a.path.style.access": str(self.path_style).lower(),
            "spark.hadoop.fs.s3a.connection.ssl.enabled": str(self.ssl).lower(),
        }
        access = os.environ.get(self.access_key_env)
        secret = os.environ.get(self.secret_key_env)
        if access and secret:
            opts["spark.hadoop.fs.s3a.access.key"] = access
            opts["spark.hadoop.fs.s3a.secret.key"] = secret
        return opts


@dataclass(frozen=True)
class ClusterSettings:
    """Settings sized for large inputs; the defaults suit a cluster, tests shrink them.

    ``shuffle_partitions`` is sized for the largest shuffle (tens of terabytes
    of decoded readings at about 1 GB per partition): adaptive execution
    coalesces the partitions of smaller shuffles, but never splits a stage
    into more partitions than it started with.
    """

    shuffle_partitions: int = 20000
    max_partition_bytes: str = "256m"
    advisory_partition_bytes: str = "256m"
    skew_factor: float = 4.0
    skew_threshold_bytes: str = "256m"
    broadcast_threshold_bytes: str = "64m"
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.shuffle.partitions": str(self.shuffle_partitions),
            "spark.sql.files.maxPartitionBytes": self.max_partition_bytes,
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": self.advisory_partition_bytes,
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": str(self.skew_factor),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": self.skew_threshold_bytes,
            "spark.sql.autoBroadcastJoinThreshold": self.broadcast_threshold_bytes,
            "spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.ui.enabled": "false",
        }
        opts.update(self.extra)
        return opts


def session_options(
    settings: ClusterSettings | None = None,
    object_store: ObjectStore | None = None,
    kafka: bool = False,
) -> dict[str, str]:
    """All builder options for a job session, as a plain dict."""
    opts = (settings or ClusterSettings()).options()
    packages = []
    if object_store is not None:
        opts.update(object_store.hadoop_options())
        packages.append(S3A_PACKAGE)
    if kafka:
        packages.append(KAFKA_PACKAGE)
    if packages:
        opts["spark.jars.packages"] = ",".join(packages)
    return opts


def build_session(
    app_name: str,
    settings: ClusterSettings | None = None,
    object_store: ObjectStore | None = None,
    kafka: bool = False,
    master: str | None = None,
) -> SparkSession:
    """Build or reuse the session of a job.

    The master is left to ``spark-submit`` unless given, so the same job runs on
    a laptop and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in session_options(settings, object_store, kafka).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is ``SparkContext.getCheckpointDir()`` when set, else the
    ``spark.checkpoint.dir`` setting.  Scratch data must live on storage every
    executor and the driver share, so a missing setting is an error rather than
    a silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/carpulse/{name}-{uuid.uuid4().hex}"
