"""Access files in formats Spark cannot read. Spark lists them, and tasks open them with Arrow.

Arrow supports mounted directories, HDFS, S3, GCS and Azure.
"""

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of each non-empty, non-hidden file in a directory or glob."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Spark path to an Arrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return LocalFileSystem(), path
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = (
        rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    )
    filesystem, root = FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{relative_path}"
