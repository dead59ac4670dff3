"""Session construction and the shared working folder.

Jobs that write (exports, staged loads, stream sinks, checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``, so every executor sees them.
Only where that setting is absent (a laptop, a unit test) is a private folder created.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater", **conf: str) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``, which only a local session may leave unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan sizing for a job reading about ``input_bytes`` on ``cores`` task slots.

    Scans split files into ``partition_bytes`` pieces; shuffles start with enough partitions that
    each holds about ``partition_bytes`` of the input (at least two waves of all cores), and adaptive
    execution then merges small ones and splits skewed ones at run time. For 100 TB on 1,000
    executors of 8 cores this gives about 400,000 shuffle partitions of 256 MiB, each comfortably
    inside an executor's memory and spilling rather than failing when a key is hot.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
