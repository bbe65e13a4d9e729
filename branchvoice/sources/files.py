"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last `glob_paths` match, or None, without fetching the others from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise FileExistsError if the path already exists."""
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{path}.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer created {path} first.")
