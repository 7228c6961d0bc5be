"""A streaming sink that writes each micro-batch to a table exactly once."""

import json
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from talkmill.session import use_default_settings, is_local
from talkmill.sources import files
from talkmill.sources.tables import Table

BatchProgress = dict[str, Any]

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(NamedTuple):
    """A table and the streaming query that writes to it."""

    table: Table
    query: StreamingQuery

    def drained(self) -> Table:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.table


def start_stream(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    write_batch: Callable[[DataFrame, BatchProgress], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> LiveTable:
    """Start a query that calls ``write_batch`` to commit each micro-batch with its progress.

    Spark replays the last batch if the query stopped before checkpointing it. The progress stored
    in the table properties identifies batches already committed, which makes replays idempotent.

    The query stops once all available data is processed, unless a trigger ``interval`` such as
    ``"5 minutes"`` is given.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(files.read_text(table.spark, f"{checkpoint}/metadata"))[
            "id"
        ]
        progress = {"stream": query_id, "batch": batch_id}
        if is_batch_committed(table, progress):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, progress)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with use_default_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return LiveTable(
            table, writer.trigger(**trigger).foreachBatch(write_if_uncommitted).start()
        )


def is_batch_committed(table: Table, progress: BatchProgress) -> bool:
    """Return whether this micro-batch has already been committed to the table."""
    properties = table.properties
    if properties.get("stream", progress["stream"]) != progress["stream"]:
        raise RuntimeError(
            f"{table.name} was filled under another checkpoint. Going on under this one would"
            " load its rows again, so restore that checkpoint or start with an empty table."
        )
    return properties.get("batch", -1) >= progress["batch"]


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Spark opens one state store per shuffle partition, and a single machine needs only one per core.
    """
    if not is_local(spark):
        return _STATE_STORE_SETTINGS
    num_cores = spark.sparkContext.defaultParallelism
    return _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_cores)}
