"""A wavelet matrix in one compressed file: token access, counting and occurrence lookup without unpacking it all.

The matrix keeps one bit of every token per level, most significant bit first.
At each level the tokens are ordered stably by the bits above it, so a token's
place one level down follows from counting ones before its place (its rank).
The file holds the bits in chunks of 65,536, each compressed on its own, and
the number of ones before each chunk; one lookup reads one chunk per level.
"""

from __future__ import annotations

import functools
import json
import struct

import numpy as np
import pyarrow as pa
from pyarrow import fs

CHUNK = 1 << 16
_MAGIC = b"WVM1"
_CODEC = pa.Codec("zstd", compression_level=1)


def write_shard(path: str, ids: np.ndarray, documents: pa.Table) -> int:
    """Write ``ids`` (all documents' ids, one after another) and the table describing them; returns the file's bytes."""
    n, width = len(ids), max(1, int(ids.max(initial=0)).bit_length())
    tokens = ids.astype(np.uint16 if width <= 16 else np.uint32)
    sink = pa.BufferOutputStream()
    sizes, ones = [], []
    for shift in range(width - 1, -1, -1):
        low, high = [tokens[:0]], []
        for at in range(0, n, CHUNK):  # chunks that stay in the processor's cache
            part = tokens[at : at + CHUNK]
            bits = ((part >> shift) & 1).astype(bool)
            packed = _CODEC.compress(np.packbits(bits, bitorder="little"), asbytes=True)
            sizes.append(len(packed))
            sink.write(packed)
            low.append(part.take(np.flatnonzero(~bits)))
            high.append(part.take(np.flatnonzero(bits)))
            ones.append(len(high[-1]))
        tokens = np.concatenate(low + high)
    table = pa.BufferOutputStream()
    with pa.ipc.new_stream(table, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(documents)
    index = np.array(sizes + ones, "<i8").tobytes()
    parts = [_CODEC.compress(index, asbytes=True), table.getvalue()]
    head = json.dumps({"n": n, "width": width, "index": len(parts[0]), "index_raw": len(index), "documents": len(parts[1])}).encode()
    store, place = fs.FileSystem.from_uri(path)
    with store.open_output_stream(place) as out:
        for part in (_MAGIC, struct.pack("<I", len(head)), head, *parts, sink.getvalue()):
            out.write(part)
        return out.tell()


class WaveletShard:
    """Reads one file. Positions count tokens from 0 over the whole shard."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        magic, length = struct.unpack("<4sI", self.file.read_at(8, 0))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a wavelet shard")
        head = json.loads(self.file.read_at(length, 8))
        self.n, self.width = head["n"], head["width"]
        at = 8 + length
        index = np.frombuffer(_CODEC.decompress(self.file.read_at(head["index"], at), head["index_raw"], asbytes=True), "<i8")
        self._documents = (at + head["index"], head["documents"])
        chunks = len(index) // 2 // self.width
        sizes = index[: len(index) // 2]
        self._sizes = sizes.reshape(self.width, chunks)
        self._at = (sum(self._documents) + np.cumsum(sizes) - sizes).reshape(self.width, chunks)
        ones = index[len(index) // 2 :].reshape(self.width, chunks)
        self._ones = np.concatenate((np.zeros((self.width, 1), np.int64), np.cumsum(ones, axis=1)), axis=1)
        self._zeros = self.n - self._ones[:, -1]
        self._chunk = functools.lru_cache(maxsize=64)(self._read_chunk)

    def documents(self) -> pa.Table:
        """The table stored beside the tokens."""
        at, size = self._documents
        return pa.ipc.open_stream(self.file.read_at(size, at)).read_all()

    def _read_chunk(self, level: int, chunk: int) -> np.ndarray:
        length = min(CHUNK, self.n - chunk * CHUNK)
        packed = self.file.read_at(int(self._sizes[level, chunk]), int(self._at[level, chunk]))
        raw = np.frombuffer(_CODEC.decompress(packed, (length + 7) // 8), np.uint8)
        return np.unpackbits(raw, count=length, bitorder="little").view(bool)

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a level."""
        chunk, rest = divmod(i, CHUNK)
        return int(self._ones[level, chunk]) + (int(np.count_nonzero(self._chunk(level, chunk)[:rest])) if rest else 0)

    def _select(self, level: int, one: bool, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a level."""
        before = self._ones[level] if one else np.minimum(np.arange(self._ones.shape[1]) * CHUNK, self.n) - self._ones[level]
        chunk = int(np.searchsorted(before, k, side="right")) - 1
        return chunk * CHUNK + int(np.flatnonzero(self._chunk(level, chunk) == one)[k - before[chunk]])

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for level in range(self.width):
            one = bool(self._chunk(level, i // CHUNK)[i % CHUNK])
            ones = self._rank(level, i)
            i = int(self._zeros[level]) + ones if one else i - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last level."""
        low, high = 0, end
        if token >> self.width:
            return 0, 0
        for level in range(self.width):
            ones = self._rank(level, low), self._rank(level, high)
            if token >> (self.width - 1 - level) & 1:
                low, high = (int(self._zeros[level]) + x for x in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (everywhere by default)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in range(self.width - 1, -1, -1):
            one = bool(token >> (self.width - 1 - level) & 1)
            i = self._select(level, one, i - int(self._zeros[level]) if one else i)
        return i

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        lower = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for level in range(self.width - 1, -1, -1):
            upper, bit = np.empty_like(lower), lower.dtype.type(1 << (self.width - 1 - level))
            for chunk in range(self._sizes.shape[1]):
                at, one = chunk * CHUNK, int(self._ones[level, chunk])
                bits, part = self._read_chunk(level, chunk), upper[at : at + CHUNK]
                low, high = np.flatnonzero(~bits), np.flatnonzero(bits)
                part[low] = lower[at - one : at - one + len(low)]
                one += int(self._zeros[level])
                part[high] = lower[one : one + len(high)] | bit
            lower = upper
        return lower
