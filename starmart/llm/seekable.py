"""Reader and writer for token ID files in the Zstandard seekable format.

    frame of document 0 | frame of document 1 | ... | table of contents | seek table

Each document is an independent frame of little-endian token IDs. The table of contents stores the
token ID width and the document IDs. The seek table stores each frame's compressed size,
uncompressed size and checksum. Both are skippable frames, so ``zstd -d`` decompresses the file to
a raw stream of token IDs.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from starmart.llm.arrays import sizes_to_offsets

# Magic numbers, checksum flag and struct layouts from the seekable format specification.
_CONTENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Streams documents to a file, buffering only 20 bytes of metadata per document."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(
            level=level, write_content_size=False
        )
        self._doc_ids = array("q")
        self._entries = bytearray()

    def add(self, doc_id: int, token_ids: np.ndarray) -> int:
        """Append a document and return its frame index."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._doc_ids.append(doc_id)
        return len(self._doc_ids) - 1

    def finish(self) -> None:
        """Write the table of contents and seek table. Readers reject files without them."""
        contents = np.array([self._id_bytes, *self._doc_ids], "<i8").tobytes()
        contents += xxhash.xxh64_digest(contents)
        self._write_frame(_build_skippable_frame(_CONTENTS_MAGIC, contents), b"")
        footer = struct.pack(
            _FOOTER, len(self._doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads a file's trailing metadata on open, then reads frames on demand.

    ``doc_ids`` holds each frame's document ID, and ``starts`` its token offset within the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T
        )
        self._offsets = sizes_to_offsets(compressed_sizes)
        contents = file.read_at(compressed_sizes[-1], self._offsets[-2])[_HEADER_BYTES:]
        if xxhash.xxh64_digest(contents[:-8]) != contents[-8:]:
            raise CorruptFileError("the list of documents does not match its checksum")
        metadata = np.frombuffer(contents[:-8], "<i8")
        self._id_bytes = int(metadata[0])
        self.doc_ids = metadata[1:]
        self.starts = sizes_to_offsets(uncompressed_sizes[:-1]) // self._id_bytes

    def read(self, start: int, stop: int) -> list[np.ndarray]:
        """Return the token IDs of each frame in ``[start, stop)`` using a single range read."""
        offsets = self._offsets[start : stop + 1] - self._offsets[start]
        data = memoryview(self._file.read_at(offsets[-1], self._offsets[start]))
        return [
            self._decode(frame_index, data[begin:end])
            for frame_index, begin, end in zip(range(start, stop), offsets, offsets[1:])
        ]

    def _decode(self, frame_index: int, data: memoryview) -> np.ndarray:
        size = (
            int(self.starts[frame_index + 1] - self.starts[frame_index])
            * self._id_bytes
        )
        try:
            uncompressed = self._decompressor.decompress(data, max_output_size=size + 1)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (
            len(uncompressed) != size
            or _checksum(uncompressed) != self._checksums[frame_index]
        ):
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER_BYTES
        if end >= 0:
            count, flags, magic = struct.unpack(
                _FOOTER, self._file.read_at(_FOOTER_BYTES, end)
            )
            size = count * _ENTRY_BYTES
            if (flags, magic) == (_HAS_CHECKSUMS, _FOOTER_MAGIC) and 0 < size <= end:
                entries = np.frombuffer(
                    self._file.read_at(size, end - size), "<u4"
                ).reshape(-1, 3)
                if entries[:, 0].sum() + _HEADER_BYTES + size == end:
                    return entries
        raise CorruptFileError("the file does not end in a sound seek table")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
