"""File utilities for any file system that Spark can access (HDFS, object stores, local disk)."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names in a marker folder, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of `parent`. Only that subfolder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tallyward-{uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def fingerprint(spark: SparkSession, paths: list[str], pattern: str = "*") -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or modified. Reads only metadata."""
    listing = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return str(
        listing.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
