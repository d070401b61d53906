"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept here can be read by every executor and outlives the loss of any of them.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.session import settings
from starmart.sources import files

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_TASK_BYTES = 16 << 20
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StarmartError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "shared"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the Spark application ends."""
    return files.make_temporary_folder(spark, get_checkpoint_folder(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse, preserving its partitions."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast one side of a join.
    """
    return _materialize(rows, make_scratch_folder(rows.sparkSession, "spill"))


@contextmanager
def spilled(rows: DataFrame, by: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`spill`, but clean up on exit so that streaming jobs do not accumulate files.

    Set ``by`` to a low-cardinality column to partition the output and enable partition pruning.
    """
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        yield (
            _materialize_partitioned(rows, folder, by)
            if by
            else _materialize(rows, folder)
        )


def small_task_settings(spark: SparkSession) -> AbstractContextManager:
    """Cap partition sizes for steps that buffer most of a task's input in a sort or hash table.

    Spark sizes tasks by compressed bytes, but rows can be up to 20 times larger in memory. The
    action must run inside the ``with`` block. Session values already below the cap are unchanged.
    """
    oversized_confs = [
        key
        for key in _PARTITION_SIZE_CONFS
        if _parse_bytes(spark.conf.get(key)) > _SMALL_TASK_BYTES
    ]
    return settings(spark, dict.fromkeys(oversized_confs, str(_SMALL_TASK_BYTES)))


@contextmanager
def spilled_in_small_tasks(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`spilled`, applying :func:`small_task_settings` only during materialization."""
    with ExitStack() as stack:
        with small_task_settings(rows.sparkSession):
            materialized = stack.enter_context(spilled(rows))
        yield materialized


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    path = files.child_path(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_partitioned(rows: DataFrame, folder: str, by: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``by``, using concurrent writers to avoid a sort."""
    path = files.child_path(folder, "rows")
    with settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.parquet(path, partitionBy=by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
