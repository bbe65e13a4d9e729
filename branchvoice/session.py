"""Spark session setup, size limits, and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from branchvoice.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
# A daily run writes the reviews several times, and Spark's default codec compresses text poorly.
REVIEW_CODEC = "zstd"

# Thresholds for switching from a cheap plan to a scalable one. Both plans give the same results.
BROADCAST_BYTES = "spark.branchvoice.broadcastBytes"
INLINE_WORDS = "spark.branchvoice.inlineWords"
INLINE_POINTS = "spark.branchvoice.inlinePoints"
ROWS_PER_TASK = "spark.branchvoice.rowsPerTask"
DENSE_LABELS = "spark.branchvoice.denseLabels"
PLAIN_SNAPSHOT_ROWS = "spark.branchvoice.plainSnapshotRows"
DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 * 2**20,
    INLINE_WORDS: 2_000,
    INLINE_POINTS: 200,
    ROWS_PER_TASK: 250_000,
    DENSE_LABELS: 64,
    PLAIN_SNAPSHOT_ROWS: 250_000,
}

SESSION_DEFAULTS = {
    "spark.app.name": "branchvoice",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let each task write to all year partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # A run plans hundreds of similar queries. These settings share generated code between them,
    # including across streams, and avoid a JVM call per column expression to record its call site.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_made")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the defaults. Master, memory and partitions are left to spark-submit."""
    return SparkSession.builder.config(
        map=SESSION_DEFAULTS | dict(settings or {})
    ).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="branchvoice-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _scratch_paths.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context."""
    scratch_dirs: list[str] = []
    token = _scratch_paths.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet: slower to write than a checkpoint, but allows column pruning."""
    scratch_dir = new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(scratch_dir, partitionBy=partition_by, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
