"""Helpers for the directory shared by all executors and for Hadoop FileSystem access."""

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results. If unset, use a temp directory in local mode, else raise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/hourbook-{uuid.uuid4().hex}"


def get_hadoop_fs_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI. PySpark has no file API for HDFS or object stores."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
