"""Store a tokenized corpus in files that support random access by document.

A token directory contains:

- ``frames/``: files in the :mod:`starmart.llm.seekable` format, range-partitioned by ``doc_id``;
- ``index``: a Parquet table mapping each document to its ``file`` and ``frame``;
- ``manifest``: a Parquet table of the files and their global token offsets, written last.

Each task attempt writes a uniquely named file, and only the attempt that Spark commits is recorded
in the two tables, so orphaned files from lost executors are never read. Executors access the
directory through PyArrow, so it can be on a mounted file system, HDFS, S3, GCS or Azure.
"""

import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array

from starmart.llm.arrays import bounded_slices, run_offsets
from starmart.llm.pieces import SentencePieceTokenizer, is_sentencepiece_model
from starmart.llm.seekable import FrameReader, FrameWriter
from starmart.llm.sharing import share
from starmart.llm.tokenizer import PortableTokenizer
from starmart.llm.words import corpus_bytes, text_slices
from starmart.operators.numbering import with_cumulative_weight
from starmart.session import settings
from starmart.sources import files

_INDEX_SCHEMA = "doc_id long, file string, frame long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20
# Keep batches small: Spark holds several off-heap copies of each while the sort fills the heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token IDs in ``doc_id`` order.

    Each file covers about ``file_bytes`` of text, or less if needed to use all cores. Token IDs
    take two bytes if the vocabulary allows it, otherwise four. ``token_dir`` must not already
    contain token files.

    A null or empty text is stored as just ``end_id``. Rows with duplicate IDs are all stored,
    ordered by text. Rows with a null ID are dropped because they cannot be looked up. Other columns
    are ignored, and empty input produces a directory that reads back as empty.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    if files.exists(spark, frames_uri := _frames_folder(spark, token_dir)):
        raise FileExistsError(f"{token_dir} already holds token files")
    tokenizer_cls = (
        SentencePieceTokenizer
        if is_sentencepiece_model(tokenizer_file)
        else PortableTokenizer
    )
    tokenizer = tokenizer_cls(tokenizer_file)
    id_bytes = 2 if max(end_id, tokenizer.largest_id()) < 1 << 16 else 4
    broadcast_tokenizer = share(spark, tokenizer)

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in text_slices(batch["text"])
        )
        if (first_batch := next(sub_batches, None)) is None:
            return
        file_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.zst"
        fs, path = _file_system(frames_uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, id_bytes)
            for sub_batch in chain([first_batch], sub_batches):
                token_ids, offsets = broadcast_tokenizer.value.encode(sub_batch["text"])
                frame_indices = [
                    writer.add(
                        doc_id, np.append(token_ids[begin:end], np.uint32(end_id))
                    )
                    for doc_id, begin, end in zip(
                        sub_batch["doc_id"].to_numpy(), offsets, offsets[1:]
                    )
                ]
                n_tokens = np.diff(offsets).astype(np.int64) + 1
                columns = [
                    sub_batch["doc_id"],
                    [file_name] * len(frame_indices),
                    frame_indices,
                    n_tokens,
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "frame", "n_tokens"])
            writer.finish()

    texts_df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts_df = texts_df.filter(col("doc_id").isNotNull())
    n_files = max(
        math.ceil(corpus_bytes(texts_df) / file_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with settings(spark, _SMALL_BATCH_CONF):
        sorted_df.mapInArrow(write_file, _INDEX_SCHEMA).write.parquet(
            files.child_path(token_dir, "index")
        )
    _build_manifest(_read_index(spark, token_dir)).write.parquet(
        files.child_path(token_dir, "manifest")
    )


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a token directory, or decompress only those listed in ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``,
    which can be decoded with ``numpy.frombuffer(ids, "<u4")``. Null, unknown and duplicate entries
    in ``doc_ids_df`` are ignored. A corrupt file fails the job.
    """
    frames_uri = _frames_folder(spark, token_dir)
    manifest_df = spark.read.parquet(files.child_path(token_dir, "manifest"))
    if doc_ids_df is None:
        requests_df = manifest_df.withColumn("frames", lit(None).cast("array<long>"))
    else:
        matched_df = _read_index(spark, token_dir).join(
            doc_ids_df.select("doc_id"), "doc_id", "semi"
        )
        file_frames_df = matched_df.groupBy("file").agg(
            sort_array(collect_list("frame")).alias("frames")
        )
        requests_df = manifest_df.join(file_frames_df, "file")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _file_system(frames_uri)
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{request['file']}") as file:
                yield from _read_frames(
                    FrameReader(file), request["start"], request["frames"]
                )

    # Partition by file count rather than size: a request row is tiny but can read an entire file.
    n_partitions = max(manifest_df.count(), 1)
    requests_df = requests_df.select("file", "start", "frames").repartitionByRange(
        n_partitions, "file"
    )
    return requests_df.mapInArrow(read_files, _DOCUMENTS_SCHEMA)


def _read_frames(
    reader: FrameReader, file_start: int, frame_indices: list[int] | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = (
        np.arange(len(reader.doc_ids))
        if frame_indices is None
        else np.array(frame_indices)
    )
    n_tokens = np.diff(reader.starts)
    for batch_slice in bounded_slices(n_tokens[frame_indices], _IDS_PER_BATCH):
        frames = frame_indices[batch_slice]
        run_bounds = run_offsets(frames - np.arange(len(frames)))
        token_ids = [
            doc_tokens.astype("<u4").tobytes()
            for start, stop in zip(run_bounds, run_bounds[1:])
            for doc_tokens in reader.read(frames[start], frames[stop - 1] + 1)
        ]
        starts = file_start + reader.starts[frames]
        columns = [reader.doc_ids[frames], starts, n_tokens[frames], token_ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _build_manifest(index_df: DataFrame) -> DataFrame:
    file_stats_df = index_df.groupBy("file").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    offsets_df = with_cumulative_weight(file_stats_df, [], col("file"), col("n_tokens"))
    return offsets_df.select(
        *file_stats_df.columns, col("weight_before").alias("start")
    )


def _read_index(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        files.child_path(token_dir, "index")
    )


def _frames_folder(spark: SparkSession, token_dir: str) -> str:
    return files.qualify_path(spark, files.child_path(token_dir, "frames"))


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, mapping ``s3a``/``s3n`` to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
