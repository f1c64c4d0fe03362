"""Reader and writer for token shards in the Zstandard seekable format, laid out as follows:

    one Zstandard frame per document: its token ids as little-endian unsigned integers
    a skippable frame with the index: bytes per token id, then each frame's doc_id
    a skippable frame with the seek table: each frame's compressed size, decompressed size and
        checksum, then a footer

Any Zstandard tool can decompress a whole shard to its token ids, as skippable frames are ignored.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tallyworks.errors import CheckFailed
from tallyworks.llm.batches import lengths_to_offsets

_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_INDEX_CHECKSUM = struct.Struct("<I")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("has_id", "?"), ("doc_id", "<i8")])


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class ShardWriter:
    """Appends documents to a stream, buffering only the index and seek table in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._index = bytearray([id_bytes])
        self._table = bytearray()

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack("<III", len(frame), len(content), _checksum(content))

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Compress and write one document as a separate frame."""
        self._add_frame(self._compressor.compress(token_ids), token_ids)
        self._index += struct.pack("<?q", doc_id is not None, doc_id or 0)

    def finish(self) -> None:
        """Write the index and the seek table."""
        index = _INDEX_CHECKSUM.pack(_checksum(self._index)) + self._index
        self._add_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        n_frames = len(self._table) // _SEEK_ENTRY.itemsize
        footer = _FOOTER.pack(n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )


class ShardReader:
    """Loads a shard's index and seek table, then reads frames on demand.

    Raises ``CheckFailed`` if the shard is truncated or corrupt.
    """

    def __init__(self, file: BinaryIO, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        self._table = self._read_seek_table()
        self._positions = lengths_to_offsets(self._table["stored"]).tolist()
        payload = self._stored(len(self._table) - 1)[_SKIPPABLE_HEADER.size :]
        index = payload[_INDEX_CHECKSUM.size :]
        if payload[: _INDEX_CHECKSUM.size] != _INDEX_CHECKSUM.pack(_checksum(index)):
            raise CheckFailed(f"{name} has a damaged index")
        self._id_type = np.dtype(f"<u{index[0]}")
        entries = np.frombuffer(index, _INDEX_ENTRY, offset=1)
        self._without_id = int(np.count_nonzero(~entries["has_id"]))
        self._doc_ids = entries["doc_id"].copy()
        self._starts = lengths_to_offsets(
            self._table["size"] // self._id_type.itemsize
        ).tolist()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def _read_at(self, size: int, offset: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def _read_seek_table(self) -> np.ndarray:
        table_end = self._file.seek(0, os.SEEK_END) - _FOOTER.size
        if table_end > 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._read_at(_FOOTER.size, table_end)
            )
            size = n_frames * _SEEK_ENTRY.itemsize
            if (flags, magic) == (
                _HAS_CHECKSUMS,
                _FOOTER_MAGIC,
            ) and 0 < size < table_end:
                table = np.frombuffer(
                    self._read_at(size, table_end - size), _SEEK_ENTRY
                )
                if table["stored"].sum() == table_end - size - _SKIPPABLE_HEADER.size:
                    return table
        raise CheckFailed(f"{self._name} doesn't end in a seek table that fits it")

    def _stored(self, frame_idx: int) -> bytes:
        start, end = self._positions[frame_idx : frame_idx + 2]
        return self._read_at(end - start, start)

    def frames_of(self, doc_id: int) -> range:
        """Return the frame indices of the documents with this ``doc_id``."""
        non_null_ids = self._doc_ids[self._without_id :]
        start, end = (
            np.searchsorted(non_null_ids, doc_id, side) for side in ("left", "right")
        )
        return range(self._without_id + start, self._without_id + end)

    def document(self, frame_idx: int) -> tuple[int | None, int, np.ndarray]:
        """Return a frame's doc_id, token offset in the shard and checksum-verified token ids."""
        try:
            content = self._decompressor.decompress(self._stored(frame_idx))
        except zstandard.ZstdError as error:
            raise CheckFailed(
                f"frame {frame_idx} of {self._name} is damaged: {error}"
            ) from error
        if _checksum(content) != self._table["checksum"][frame_idx]:
            raise CheckFailed(
                f"frame {frame_idx} of {self._name} is damaged: wrong checksum"
            )
        doc_id = (
            int(self._doc_ids[frame_idx]) if frame_idx >= self._without_id else None
        )
        return doc_id, self._starts[frame_idx], np.frombuffer(content, self._id_type)
