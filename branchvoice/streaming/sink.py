"""An exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from branchvoice.plans.folders import compact_recent
from branchvoice.schemas import WAREHOUSE_TABLES
from branchvoice.session import scratch_space
from branchvoice.sources.warehouse import Warehouse

# Late reviews are always accepted, so state never expires. Keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for the keys that the session hasn't set.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    missing_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each `write_batch` call atomically with its micro-batch id.

    On restart, Spark replays the last micro-batch; if it was already committed, the write is
    skipped. Without a trigger `interval`, such as "1 minute", the query stops after processing all
    available data. Every micro-batch adds folders, so small ones are compacted periodically.
    """
    marker_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(warehouse.spark), warehouse.transaction():
            last_committed_id = warehouse.marked(marker_key)
            if last_committed_id is None or batch_id > last_committed_id:
                write_batch(batch_df)
                warehouse.mark(marker_key, batch_id)
                for table in WAREHOUSE_TABLES.values():
                    compact_recent(warehouse, table)
            elif batch_id == last_committed_id:
                # A replayed batch must still be computed, or Spark wouldn't commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of stream {name} is older than its tables."
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(stream.sparkSession):
        return (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .start()
        )
