"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.session import session_settings
from tillwatch.sources.files import Folder
from tillwatch.sources.growing import (
    BATCH_NUMBER,
    AppendTable,
    UpsertTable,
    id_range_partitioning,
    open_seen_ids,
)
from tillwatch.sources.inputs import stream_table
from tillwatch.sources.stored import LoadId, Table, Warehouse

BatchWriter = Callable[[DataFrame, LoadId], None]

# Each state partition writes several files per micro-batch, regardless of its key count.
STREAM_SHUFFLE_PARTITIONS = 8


class StreamRun:
    """A run of the streaming job `name`, with its tables and checkpoint stored in `out_dir`.

    `files_per_batch` limits the micro-batch size. `every` sets a processing-time trigger, such as
    '1 minute', and the query runs until stopped. Without it, the query ends once it has processed
    all available data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int | None = None,
        every: str | None = None,
    ):
        self._spark = spark
        self._name = name
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, out_dir)
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self._spark, self._data_dir, table_name, self._files_per_batch
        )

    def table(self, name: str, schema: str | StructType, **options) -> Table:
        """Return one of the job's tables, creating an empty one if it does not exist."""
        table = self._warehouse.table(name, **options)
        if not table.exists():
            table.create(schema)
        return table

    def table_by(self, name: str, schema: StructType, by: str) -> AppendTable:
        """Get or create an append table, range-partitioned for lookups on the ID column `by`."""
        return AppendTable(self.table(name, schema, **id_range_partitioning(by)), by)

    def upsert_table(
        self, name: str, schema: StructType, keys: Sequence[str], by: str | None = None
    ) -> UpsertTable:
        """Get or create a table that micro-batches upsert into by `keys`.

        Unless key cardinality is bounded by the calendar, set `by` to an ID column in `keys` to
        range-partition the table.
        """
        table_schema = StructType(list(schema)).add(BATCH_NUMBER, "long")
        layout = {} if by is None else id_range_partitioning(by)
        return UpsertTable(
            self.table(name, table_schema, upsert_keys=keys, **layout), by
        )

    def process(
        self, stream: DataFrame, write_batch: BatchWriter, final_sink: Table
    ) -> None:
        """Call `write_batch` with the new or updated rows of each micro-batch.

        Spark replays an unfinished batch on restart. To be idempotent, `write_batch` must pass the
        load ID to every write and write to `final_sink` last.
        """
        _await_termination(self._start(stream, write_batch, final_sink))

    def process_once_each(
        self, stream: DataFrame, key: str, write_batch: BatchWriter
    ) -> None:
        """Like `process`, but deduplicate across batches, keeping each `key`'s first delivery."""
        seen_ids = open_seen_ids(self._warehouse, f"{self._name}_seen", key)

        def write_deduplicated(batch_df: DataFrame, load: LoadId) -> None:
            write_batch(seen_ids.unseen(batch_df.distinct()), load)
            # Record the IDs last, so that a replayed batch yields the same rows.
            seen_ids.add(batch_df, load)

        self.process(stream, write_deduplicated, seen_ids.table)

    def maintain(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        num_partitions: int = STREAM_SHUFFLE_PARTITIONS,
    ) -> DataFrame:
        """Upsert a streaming aggregate into the table named after the job, and return its rows.

        `num_partitions` applies to the state store and every shuffle, and is fixed by the first
        run. The default suits calendar-bounded keys, since the scan tasks do partial aggregation.
        """
        sink = self.upsert_table(self._name, agg_df.schema, keys)
        with session_settings(
            self._spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = self._start(agg_df, sink.upsert, sink.table)
        _await_termination(query)
        return sink.read()

    def _start(
        self, stream: DataFrame, write_batch: BatchWriter, final_sink: Table
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load = LoadId(self._name, batch_id)
            if final_sink.has_load(load):
                # Spark only advances its state store if the replayed batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, load)

        checkpoint_dir = f"{self._warehouse.path}/_progress/{self._name}"
        # Without the checkpoint, batch IDs restart at 0 and new data would be skipped as a replay.
        if (
            self._name in final_sink.loads
            and not Folder(self._spark, checkpoint_dir).names()
        ):
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone; start the stream in a new folder"
            )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**self._trigger)
            .foreachBatch(process_batch)
            .start()
        )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
