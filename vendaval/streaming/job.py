"""Streaming query lifecycle: starting, stopping and resuming from a checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vendaval.sources.layout import BATCH_COLUMN
from vendaval.sources.warehouse import Warehouse

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_settings_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of `changes` to `table` using `write_batch`.

    Checkpoints are stored under the warehouse root. On restart, Spark replays the last uncommitted
    batch with the same batch ID, so `write_batch` must be idempotent.
    """

    warehouse: Warehouse
    table: str
    changes: DataFrame
    write_batch: Callable[[DataFrame, int], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.table}"
            )
            .trigger(**trigger)
        )
        with _default_to_rocksdb_state_store(self.changes.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return `result()`."""
        self.start().awaitTermination()
        if not self.warehouse.has(self.table):
            # No input has arrived yet. The first real batch will overwrite this empty one.
            self.write_batch(
                self.warehouse.spark.createDataFrame([], self.changes.schema), 0
            )
        return self.result()

    def result(self) -> DataFrame:
        """Read the target table as of the last written batch."""
        return self.warehouse.read(self.table).drop(BATCH_COLUMN)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured.

    There is no watermark, so state is unbounded and should be kept off-heap. A query copies the
    session configuration when it starts, so the setting can be restored immediately afterwards.
    """
    with _settings_lock, ExitStack() as cleanup:
        if not spark.conf.get(STATE_STORE_SETTING, None):
            spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
            cleanup.callback(spark.conf.unset, STATE_STORE_SETTING)
        yield
