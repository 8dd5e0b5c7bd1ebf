"""Start streaming queries. Each query checkpoints in its target directory and resumes on restart."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.jobs.maintained import MaintainedTable

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, target_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if omitted."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream_df: DataFrame,
    table: MaintainedTable,
    trigger_interval: str | None = None,
    compact_after: int | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the table exactly once.

    If ``compact_after`` is set, the table is compacted whenever it exceeds that many loads. Streaming
    state is kept off-heap in RocksDB unless the session configures a state store provider.
    """
    table.compact_after = compact_after or table.compact_after

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.load(batch_df, f"batch-{batch_id}"):
            # A replayed batch must still be evaluated so that any upstream state is updated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        table.from_stream(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_PROVIDER_CONF, None):
        return start(writer, table.store.path, trigger_interval)
    # A query captures the session config when it starts, so the setting can be unset afterwards.
    conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE_PROVIDER)
    try:
        return start(writer, table.store.path, trigger_interval)
    finally:
        conf.unset(STATE_PROVIDER_CONF)
