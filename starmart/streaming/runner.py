"""Run streaming jobs and backfill them from existing tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starmart.operators.reshape import conform_to_schema
from starmart.session import settings
from starmart.sources import files
from starmart.sources.folder import FolderStore
from starmart.workspace import make_scratch_folder

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 16 << 20

# Minimum number of micro-batches, and so checkpoints, in a backfill, even for a small table.
_MIN_BATCHES = 3

# Reports can arrive months late and must still count, so no job has a watermark and state never
# expires. RocksDB keeps that state on disk, off the heap, and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, renames are atomic and Hadoop already writes checksums. Spark's safeguards
# for both spawn several processes per file there, roughly doubling a batch's file operations.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its input schema and a function that builds its named writers."""

    schema: StructType
    outputs: Callable[[DataFrame, FolderStore], Mapping[str, DataStreamWriter]]

    def start(
        self,
        landing: str,
        store: FolderStore,
        interval: str | None = None,
        **source_options: str | int,
    ) -> list[StreamingQuery]:
        """Start the job's queries, reading the Parquet files under ``landing`` in place.

        With a trigger ``interval`` such as ``"1 minute"`` the job keeps running; without one it
        stops after processing the available data. Checkpoints are saved in ``store``, so a restart
        resumes with exactly-once semantics. ``source_options`` are passed to Spark's file source,
        for example ``maxBytesPerTrigger`` to limit the batch size.
        """
        spark = store.spark
        # By default Spark ignores files more than a week older than the newest one it has seen.
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
            **source_options,
        }
        reader = spark.readStream.schema(self.schema).options(**options)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = files.child_path(store.root, "_progress")
        checkpoint_settings = (
            _LOCAL_CHECKPOINT_SETTINGS
            if files.is_local_path(spark, checkpoint_dir)
            else {}
        )
        with settings(spark, _STATE_SETTINGS | checkpoint_settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=files.child_path(checkpoint_dir, name)
                )
                for name, writer in self.outputs(reader.parquet(landing), store).items()
            ]

    def catch_up(
        self, landing: str, store: FolderStore, **source_options: str | int
    ) -> None:
        """Process all files that have arrived since the last run, then stop."""
        await_queries(self.start(landing, store, **source_options))

    def backfill(
        self, source_path: str, store: FolderStore, batch_bytes: int = 64 << 30
    ) -> None:
        """Backfill the job's tables from a Parquet table, in batches of up to ``batch_bytes``.

        An initial run processes one file to fail fast on errors, and a second run resumes from its
        checkpoint. Files are read in place, except that a single-file table is first split into
        files of consecutive rows, because a batch cannot be smaller than one file.
        """
        spark = store.spark
        if len(spark.read.parquet(source_path).inputFiles()) == 1:
            source_path = self._cut_into_files(spark, source_path, batch_bytes)
        first_file = unquote(
            min(spark.read.schema(self.schema).parquet(source_path).inputFiles())
        )
        first_file_glob = re.sub(r"[^\w.-]", "?", first_file.rpartition("/")[2])
        table_bytes = files.size(spark, source_path)
        with settings(
            spark,
            {_SHUFFLE_PARTITIONS_CONF: str(_state_partition_count(spark, table_bytes))},
        ):
            max_bytes = min(batch_bytes, table_bytes // _MIN_BATCHES)
            self.catch_up(
                source_path,
                store,
                maxBytesPerTrigger=max_bytes,
                pathGlobFilter=first_file_glob,
            )
            self.catch_up(source_path, store, maxBytesPerTrigger=max_bytes)

    def _cut_into_files(
        self, spark: SparkSession, source_path: str, file_bytes: int
    ) -> str:
        df = conform_to_schema(spark.read.parquet(source_path), self.schema)
        num_files = max(files.size(spark, source_path) // file_bytes + 1, _MIN_BATCHES)
        output_dir = files.child_path(make_scratch_folder(spark, "backfill"), "rows")
        df.write.option("maxRecordsPerFile", df.count() // num_files + 1).parquet(
            output_dir
        )
        return output_dir


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's updated rows to ``process_batch``.

    Spark replays interrupted batches, so ``process_batch`` must be idempotent.
    """
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: process_batch(df)
    )


def _state_partition_count(spark: SparkSession, table_bytes: int) -> int:
    """Size the state partition count to the input and cores, since Spark never coalesces state."""
    target_count = max(
        table_bytes // _INPUT_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(target_count, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))
