"""Parquet tables on a shared filesystem, with merges that rewrite only the affected partitions."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.errors import LoadError, SchemaError
from starmart.operators.joins import null_safe_join
from starmart.operators.sieve import sift
from starmart.session import RECOMMENDED_SETTINGS, settings
from starmart.sources import files
from starmart.sources.store import Store, align_to_table_schema
from starmart.workspace import make_scratch_folder, spilled

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories inside a table where Spark stages new partitions until the write commits.
_UNCOMMITTED_GLOB = ".spark-staging-*"

# Up to this many changes, the keys are small enough for Spark to broadcast directly.
_SMALL_CHANGESET_ROWS = 50_000

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class FolderStore(Store):
    """A store with one subdirectory of ``root`` per table, readable by any Parquet tool.

    Alongside the tables, ``_notes`` holds JSON metadata such as table definitions, and
    ``_incoming`` stages a table's new rows until the write completes. Existing rows are removed
    only by a Spark overwrite.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "FolderStore":
        """Create an empty store in the shared checkpoint directory for a one-off job run."""
        return cls(spark, make_scratch_folder(spark, label))

    def path(self, table: str) -> str:
        """Return the path of the table's directory."""
        return files.child_path(self.root, table)

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, files.child_path(self.path(table), "_SUCCESS"))

    def read(
        self, table: str, partitions: Sequence[str | None] | None = None
    ) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others' files.

        Raises ``LoadError`` instead of returning partial data if the last load did not finish.
        """
        is_incomplete = self.note(table, "definition") and not self._is_complete(table)
        if is_incomplete or self.note(table, "pending"):
            raise LoadError(
                f"the last load of the table {table} did not finish; run it again"
            )
        reader = self.spark.read.schema(self.schema(table))
        if partitions is None:
            return reader.parquet(self.path(table))
        column = self._partition_column(table)
        existing = self._partition_names(table)
        selected = {
            _partition_name(column, value) for value in partitions
        }.intersection(existing)
        paths = (files.child_path(self.path(table), name) for name in sorted(selected))
        return reader.option("basePath", self.path(table)).parquet(*paths)

    def schema(self, table: str) -> StructType:
        """Return the saved schema, or infer it from the files of an externally written table."""
        if definition := self.note(table, "definition"):
            return StructType.fromJson(definition["schema"])
        return self.spark.read.parquet(self.path(table)).schema

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table, optionally partitioning it by ``partition_by``.

        Rows are written once, without a shuffle, so partition skew does not slow the write. An
        existing table keeps its old rows until all of the new ones have been written.
        """
        self._finish_replacing(table)
        definition = _table_definition(rows, partition_by)
        if not (self.exists(table) or self.note(table, "pending")):
            self.save_note(table, "definition", definition)
            _save(rows, partition_by, self.path(table))
            return
        _save(rows, partition_by, self._incoming_path(table))
        self.save_note(
            table, "pending", {"definition": definition, "load": uuid.uuid4().hex}
        )
        self._finish_replacing(table)

    def split(self, table: str, rows: DataFrame, by: str) -> None:
        """Overwrite the table, partitioning it by the low-cardinality column ``by``.

        Intended for a few outputs, such as valid and quarantined rows. They are written in one
        pass without a shuffle or a sort, and each row goes to exactly one of them.
        """
        with settings(self.spark, {_MAX_WRITERS_CONF: "8"}):
            self.replace(table, rows, by)

    @contextmanager
    def draft(self) -> Iterator["FolderStore"]:
        """Yield an empty temporary store for building a partitioned table in several writes.

        As with :meth:`split`, the writes avoid a sort. They are not visible to readers until
        :meth:`adopt` is called inside the ``with`` block.
        """
        with (
            files.temporary_folder(
                self.spark, files.child_path(self.root, "_incoming")
            ) as tmp_dir,
            settings(self.spark, {_MAX_WRITERS_CONF: "8"}),
        ):
            yield FolderStore(self.spark, tmp_dir)

    def adopt(
        self,
        table: str,
        draft: "FolderStore",
        partitions: Sequence[str],
        columns: Sequence[str],
    ) -> None:
        """Replace the table with the given partitions and columns of ``draft`` by moving files."""
        self._finish_replacing(table)
        partition_by = draft._partition_column(table)
        incoming_path = self._incoming_path(table)
        empty_df = draft.read(table, []).select(*columns)
        _save(empty_df, partition_by, incoming_path)
        selected = {_partition_name(partition_by, value) for value in partitions}
        for name in selected.intersection(draft._partition_names(table)):
            files.move(
                self.spark, f"{draft.path(table)}/{name}", f"{incoming_path}/{name}"
            )
        definition = _table_definition(empty_df, partition_by)
        self.save_note(
            table, "pending", {"definition": definition, "load": uuid.uuid4().hex}
        )
        self._finish_replacing(table)

    def reload(self, table: str, rows: DataFrame) -> None:
        self._finish_replacing(table)
        if self.note(table, "definition") or self.exists(table):
            rows = align_to_table_schema(rows, self.schema(table))
        self.replace(table, rows, self._partition_column(table))

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to the table. ``partition_by`` applies only if the table is new."""
        self.recover(table)
        if not files.exists(self.spark, self.path(table)):
            self.save_note(table, "definition", _table_definition(rows, partition_by))
        else:
            rows = align_to_table_schema(rows, self.schema(table))
        _writer(rows, self._partition_column(table)).mode("append").save(
            self.path(table)
        )

    def append_batch(
        self, table: str, rows: DataFrame, partition_by: str, batch_id: int
    ) -> None:
        """Append rows in ``batch_id`` subpartitions. Replaying a batch overwrites them."""
        rows = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if not self._holds_partitions(table, partition_by):
            self._create(table, rows.limit(0), partition_by)
        writer = _writer(
            align_to_table_schema(rows, self.schema(table)),
            partition_by,
            mode="dynamic",
        )
        with _concurrent_writers(rows):
            writer.partitionBy(partition_by, "batch_id").save(self.path(table))

    def stream_into(self, table: str, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch to the table exactly once."""
        self.save_note(table, "definition", _table_definition(stream, None))
        return stream.writeStream.format("parquet").option("path", self.path(table))

    def replace_partition(
        self, table: str, rows: DataFrame, by: str, value: date | int
    ) -> None:
        """Overwrite the partition ``by=value`` with ``rows``, creating the table if absent.

        Other partitions are left untouched, so this works as an idempotent append.
        """
        rows = rows.withColumn(by, lit(value))
        if not self._holds_partitions(table, by):
            self._create(table, rows.limit(0), by)
        aligned_df = align_to_table_schema(rows, self.schema(table)).drop(by)
        _writer(aligned_df, None).save(self._partition_path(table, by, str(value)))

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        partition_by: str,
        delete_flag: str | None = None,
        is_spilled: bool = False,
    ) -> None:
        """Upsert ``changes``, replacing all existing rows of each key with that key's new rows.

        Key matching is null-safe. A change whose boolean ``delete_flag`` column is true deletes
        its key and inserts nothing. A key must always map to the same partition.

        Each row of the affected partitions is written once, and Spark swaps the partitions in when
        all are written. The merge is idempotent: after a failure, rerun it with the same changes
        and no rows are lost. Rows known to be unchanged are copied without a shuffle.

        The changes are read several times, so they are first materialized to disk, unless
        ``is_spilled`` indicates that they already are.
        """
        self.recover(table)
        if not self._holds_partitions(table, partition_by):
            initial_df = _select_upserts(changes, delete_flag).hint(
                "rebalance", partition_by
            )
            self._create(table, initial_df, partition_by)
            return
        with (
            nullcontext(changes) if is_spilled else spilled(changes)
        ) as materialized_df:
            self._merge_pinned(table, materialized_df, keys, partition_by, delete_flag)

    def recover(self, table: str) -> None:
        """Recover a table from an interrupted write. Call this before deriving changes from it."""
        self._finish_replacing(table)
        if not (pending := self.note(table, "pending")):
            return
        column = self._partition_column(table)
        path = self.path(table)
        for name in set(files.list_names(self.spark, path, _UNCOMMITTED_GLOB)) - set(
            pending["leftovers"]
        ):
            staging_dir = f"{path}/{name}"
            staged_paths = [
                f"{staging_dir}/{part}"
                for part in files.list_names(self.spark, staging_dir, "*=*")
            ]
            # Spark swaps partitions only after writing _SUCCESS; without it the table is untouched.
            if staged_paths and files.exists(self.spark, f"{staging_dir}/_SUCCESS"):
                reader = self.spark.read.schema(self.schema(table)).option(
                    "basePath", staging_dir
                )
                _save(reader.parquet(*staged_paths), column, path, mode="dynamic")
        if missing := sorted(
            set(pending["partitions"]) - set(self._partition_names(table))
        ):
            raise LoadError(
                f"the table {table} has lost {', '.join(missing)}; load it again in full"
            )
        self.save_note(table, "pending", {})

    def note(self, table: str, topic: str) -> dict:
        """Read the table's metadata for ``topic``, or return an empty dict if there is none."""
        return files.read_metadata(self.spark, self._note_path(table, topic))

    def save_note(self, table: str, topic: str, note: dict) -> None:
        """Durably write the table's metadata for ``topic`` as a small JSON document."""
        files.write_metadata(self.spark, self._note_path(table, topic), note)

    def _finish_replacing(self, table: str) -> None:
        """Commit a fully staged overwrite, if any: truncate the table and move the new files in."""
        pending = self.note(table, "pending")
        if not (definition := pending.get("definition")):
            return
        incoming_path = self._incoming_path(table)
        truncate_marker = {"load": pending["load"]}
        staged_names = set(files.list_names(self.spark, incoming_path)) - {"_SUCCESS"}
        if self.note(table, "emptied") != truncate_marker:
            empty_df = self.spark.read.schema(
                StructType.fromJson(definition["schema"])
            ).parquet()
            _writer(empty_df, definition["partition_by"]).save(self.path(table))
            self.save_note(table, "emptied", truncate_marker)
        for name in staged_names:
            files.move(
                self.spark, f"{incoming_path}/{name}", f"{self.path(table)}/{name}"
            )
        self.save_note(table, "definition", definition)
        self.save_note(table, "pending", {})

    def _merge_pinned(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        column: str,
        flag: str | None,
    ) -> None:
        by_partition = changes.groupBy(col(column).cast("string"))
        partition_stats = by_partition.agg(
            F.max(_is_upsert(flag)), F.count("*")
        ).collect()
        existing = self._partition_names(table)
        affected = {
            value: has_upserts
            for value, has_upserts, _ in partition_stats
            if has_upserts or _partition_name(column, value) in existing
        }
        if not affected:
            return
        target_df = self.read(table, list(affected))
        unchanged_df = _unchanged_rows(
            target_df,
            changes.select(*keys),
            sum(count for *_, count in partition_stats),
        )
        upserts_df = align_to_table_schema(
            _select_upserts(changes, flag), target_df.schema
        ).hint("rebalance", column)

        def list_files(value: str | None) -> list[str]:
            return files.list_names(
                self.spark, self._partition_path(table, column, value)
            )

        old_files = {
            value: list_files(value)
            for value, has_upserts in affected.items()
            if not has_upserts
        }
        stale_dirs = files.list_names(self.spark, self.path(table), _UNCOMMITTED_GLOB)
        self.save_note(
            table, "pending", {"partitions": existing, "leftovers": stale_dirs}
        )
        try:
            _save(
                unchanged_df.unionByName(upserts_df),
                column,
                self.path(table),
                mode="dynamic",
            )
            # Dynamic overwrite replaces only partitions that receive rows. If a partition still has
            # its old files, all of its rows were deleted, so overwrite it with an empty file.
            emptied = [
                value
                for value, names in old_files.items()
                if list_files(value) == names
            ]
            remaining = sorted(
                set(existing) - {_partition_name(column, value) for value in emptied}
            )
            self.save_note(
                table, "pending", {"partitions": remaining, "leftovers": stale_dirs}
            )
            for value in emptied:
                empty_df = upserts_df.drop(column).limit(0)
                _writer(empty_df, None).save(self._partition_path(table, column, value))
        except Exception:
            self.recover(table)
            raise
        self.save_note(table, "pending", {})

    def _create(self, table: str, rows: DataFrame, partition_by: str) -> None:
        """Create a table. Only files left by an interrupted creation may be overwritten."""
        if files.exists(self.spark, self.path(table)) and not self.note(
            table, "creation"
        ):
            raise LoadError(
                f"the table {table} is not marked as complete; load it again in full"
            )
        self.save_note(table, "creation", {"pending": True})
        self.replace(table, rows, partition_by)
        self.save_note(table, "creation", {})

    def _is_complete(self, table: str) -> bool:
        stream_metadata_path = files.child_path(self.path(table), "_spark_metadata")
        return self.exists(table) or files.exists(self.spark, stream_metadata_path)

    def _partition_names(self, table: str) -> list[str]:
        return files.list_names(self.spark, self.path(table), "*=*")

    def _partition_column(self, table: str) -> str | None:
        return self.note(table, "definition").get("partition_by")

    def _holds_partitions(self, table: str, column: str) -> bool:
        exists = self.exists(table)
        if exists and self._partition_column(table) != column:
            raise SchemaError(f"the table {table} is not partitioned by {column}")
        return exists

    def _partition_path(self, table: str, column: str, value: str | None) -> str:
        return files.child_path(self.path(table), _partition_name(column, value))

    def _note_path(self, table: str, topic: str) -> str:
        return files.child_path(
            files.child_path(self.root, "_notes"), f"{table}.{topic}.json"
        )

    def _incoming_path(self, table: str) -> str:
        return files.child_path(files.child_path(self.root, "_incoming"), table)


def hash_bucket(key: str, buckets: int) -> Column:
    """Hash ``key`` evenly into buckets, for a table with no natural partition column."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a partition column as strings."""
    return [
        row[0] for row in rows.select(col(column).cast("string")).distinct().collect()
    ]


def in_partitions(column: str, values: Sequence[str | None]) -> Column:
    """Build a partition-pruning predicate that matches the given partition values."""
    predicate = (
        col(column)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return predicate | isnull(column) if None in values else predicate


def _is_upsert(delete_flag: str | None) -> Column:
    return ~col(delete_flag).eqNullSafe(True) if delete_flag else lit(True)


def _select_upserts(changes: DataFrame, delete_flag: str | None) -> DataFrame:
    return (
        changes.filter(_is_upsert(delete_flag)).drop(delete_flag)
        if delete_flag
        else changes
    )


def _unchanged_rows(
    target_df: DataFrame, changed_keys: DataFrame, num_changes: int
) -> DataFrame:
    keys = changed_keys.columns
    if num_changes <= _SMALL_CHANGESET_ROWS:
        return null_safe_join(target_df, changed_keys.distinct(), keys, "anti")
    unmatched_df, candidates_df = sift(target_df, changed_keys, keys)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, changed_keys.distinct(), keys, "anti")
    )


def _partition_name(column: str, value: str | None) -> str:
    return f"{column}={value or _NULL_PARTITION}"


def _table_definition(rows: DataFrame, partition_by: str | None) -> dict:
    return {
        "schema": rows.schema.toNullable().jsonValue(),
        "partition_by": partition_by,
    }


def _concurrent_writers(rows: DataFrame) -> AbstractContextManager:
    """Let each task keep one file open per partition, avoiding Spark's default pre-write sort."""
    max_writers = rows.sparkSession.conf.get(
        _MAX_WRITERS_CONF, RECOMMENDED_SETTINGS[_MAX_WRITERS_CONF]
    )
    return settings(rows.sparkSession, {_MAX_WRITERS_CONF: max_writers})


def _save(
    rows: DataFrame, partition_by: str | None, path: str, mode: str = "static"
) -> None:
    with _concurrent_writers(rows):
        _writer(rows, partition_by, mode).save(path)


def _writer(
    rows: DataFrame, partition_by: str | None, mode: str = "static"
) -> DataFrameWriter:
    """Build an overwrite writer. ``dynamic`` mode replaces only partitions that receive rows."""
    writer = (
        rows.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(partition_by) if partition_by else writer
