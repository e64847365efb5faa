"""Helpers for the cluster's file system and for materializing intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logtide.session import is_local


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtide-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/logtide/{prefix}-{uuid4().hex}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the next numbered subfolder, so that a write does not overwrite the previous version."""
    latest_version = max(
        (int(name) for name in list_names(spark, folder) if name.isdigit()), default=0
    )
    return f"{folder}/{latest_version + 1:06d}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back, truncating the lineage.

    Unlike a checkpoint, a table has accurate size statistics, which Spark uses to plan broadcast joins.
    The table is partitioned by ``split_by``, if given, to allow partition pruning. Its folder is deleted
    when the application exits.
    """
    folder = new_folder_path(rows.sparkSession, "stage")
    rows.write.parquet(folder, partitionBy=split_by)
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, "{folder/a,folder/b}", to avoid a JVM round trip per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        name[:-1] for name in listing.split(f"{fs.makeQualified(hadoop_path)}/")[1:]
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _get_jvm_class(spark: SparkSession, class_name: str):
    """Look up a class in the session's JVM. PySpark has no file system API, so this is used to access Hadoop's."""
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
