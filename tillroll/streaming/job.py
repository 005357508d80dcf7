"""Write streaming results to the warehouse with exactly-once semantics across restarts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import session_settings
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.warehouse import Transaction, Warehouse

# Limit the micro-batch size when processing a backlog, and ingest files regardless of their modification time.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(4 * 2**30), "maxFileAge": "36500d"}

# Compact this many appended batches into one part to avoid accumulating small files.
BATCHES_PER_COMPACTION = 100
_BATCH_PREFIX = "batch-"

# Duplicates and late records can arrive at any time, so state never expires. Keep it on disk and checkpoint changelogs.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Writes one micro-batch, given a part name that is stable across retries.
Sink = Callable[[Transaction, DataFrame, str], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its sink, and the callbacks to run `after` each micro-batch."""

    name: str
    rows: DataFrame
    sink: Sink
    output_mode: str = "append"
    after: Sequence[Callable[[Warehouse], None]] = ()

    def start(
        self,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint in the warehouse.

        With a `trigger_interval` such as "1 minute", run indefinitely; otherwise, process the available data and stop.
        `state_partitions` is fixed by the first run, and defaults to the session's shuffle partitions.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            partial(self._store, warehouse)
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with session_settings(
            self.rows.sparkSession, _STATE_STORE_SETTINGS | partition_settings
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{warehouse.root.uri}/streams/{self.name}"
            )

    def create_tables(self, warehouse: Warehouse) -> None:
        """Write an empty batch so that the job's tables can be read before any data arrives."""
        self._store(
            warehouse,
            warehouse.spark.createDataFrame([], self.rows.schema).limit(0),
            "empty",
        )

    def _store(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int | str
    ) -> None:
        # Spark disables adaptive execution in a stateful stream's session, but the sink needs it for skewed joins.
        aqe_context = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, scratch_scope(
            warehouse.spark
        ), warehouse.change() as transaction:
            self.sink(transaction, batch_df, f"{_BATCH_PREFIX}{batch_id}")
        for callback in self.after:
            callback(warehouse)


def make_append_sink(
    route_batch: Callable[[DataFrame], Mapping[str, DataFrame]], cache: bool = True
) -> Sink:
    """Return a sink that appends the output of `route_batch` to each table, skipping batches already written.

    `cache` can be disabled if `route_batch` reads the batch only once.
    """

    def append_batch(
        transaction: Transaction, batch_df: DataFrame, part_name: str
    ) -> None:
        try:
            dfs_by_table = route_batch(batch_df.persist() if cache else batch_df)
            if any(part_name in transaction.parts(table) for table in dfs_by_table):
                # Streaming state only advances when the batch is consumed, so force evaluation with a no-op write.
                batch_df.write.format("noop").mode("append").save()
                return
            for table, df in dfs_by_table.items():
                _compact_small_batches(transaction, table, f"before-{part_name}")
                transaction.put_part(table, part_name, df)
        finally:
            batch_df.unpersist()

    return append_batch


def make_upsert_sink(table: str, key_columns: Sequence[str]) -> Sink:
    """Return an idempotent sink that upserts each batch into `table` on `key_columns`."""
    return lambda transaction, batch_df, _: transaction.upsert(
        table, key_columns, batch_df
    )


def _compact_small_batches(
    transaction: Transaction, table: str, compacted_part_name: str
) -> None:
    batch_parts = [
        part for part in transaction.parts(table) if part.startswith(_BATCH_PREFIX)
    ]
    if len(batch_parts) >= BATCHES_PER_COMPACTION:
        transaction.merge_parts(table, batch_parts, compacted_part_name)
