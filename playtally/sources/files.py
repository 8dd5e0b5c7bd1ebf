"""File utilities for any storage Spark can access: local, HDFS or an object store."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the sorted names in ``folder`` that start with ``prefix``; empty if it does not exist."""
    fs, pattern = get_filesystem_and_path(spark, f"{folder}/{prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary file and rename it, so readers never see a partial write."""
    folder, _, name = qualify_path(spark, path).rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid4().hex}"
    write_text(spark, temp_path, text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    (_, source), (_, target) = get_filesystem_and_path(
        spark, temp_path
    ), get_filesystem_and_path(spark, f"{folder}/{name}")
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(source, target, options)
